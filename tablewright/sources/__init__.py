"""Readers and writers: Parquet, CSV, JSON Lines, JDBC, workbooks and folders of text files."""
