"""Readers for all source data: text files, workbooks, a database and Parquet."""
