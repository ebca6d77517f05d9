"""Readers and writers: Parquet tables, workbook folders and CSV exports."""
