"""Pure row-level column expressions, independent of tables and storage paths."""
