"""Data I/O: schemas, input files, stored tables and output files."""
