"""Data coverage over time for subjects and studies: gaps, retention, outages and time bins."""
