"""Readers and writers: declared schemas, input tables, CSV import/export and job outputs."""
