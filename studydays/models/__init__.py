"""Models of data collection patterns: empty days, dropout, daily habits and wear time."""
