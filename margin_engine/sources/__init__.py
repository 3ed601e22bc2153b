"""Readers and writers: Parquet tables, CSV dialects and spreadsheet workbooks."""
