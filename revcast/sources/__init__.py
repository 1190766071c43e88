"""Sources: the landing folder listing, raw feed files and raw JSON records."""
