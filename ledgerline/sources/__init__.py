"""Readers and writers: Parquet tables, versioned output tables, files and workbooks."""
