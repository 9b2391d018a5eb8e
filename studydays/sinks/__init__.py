"""Output sinks: CSV reports with exact filenames, and incrementally updated Parquet tables."""
