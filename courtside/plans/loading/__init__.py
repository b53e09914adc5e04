"""Loading raw sources into keyed tables and keeping those tables up to date."""
