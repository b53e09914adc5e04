"""Data quality reports on mismatches, duplicates and invalid values."""
