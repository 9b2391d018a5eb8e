"""Wrist actigraphy: watch exports, sensor samples and watch-swap forms."""
