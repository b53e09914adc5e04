"""Validation and parsing of raw CSV deliveries before they are loaded."""
