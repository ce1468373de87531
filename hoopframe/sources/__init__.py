"""I/O for Parquet and catalog tables, raw CSV and JSON input files, and working storage."""
