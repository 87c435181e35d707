"""End-to-end jobs that read an input directory and write tables and reports to an output directory."""
