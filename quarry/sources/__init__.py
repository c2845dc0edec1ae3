"""Readers: Parquet tables, text folders, delimited files, binary listings and message logs."""
