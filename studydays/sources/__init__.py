"""Data sources: Parquet tables, archive folders and the text files they contain."""
