"""Consent tracking: consent sheets, the consent register, and the eligibility filter applied to all reports."""
