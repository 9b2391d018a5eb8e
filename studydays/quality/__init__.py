"""Data quality checks on the inputs to the daily counts: duplicates, clock changes, bursts, devices and outliers."""
