"""Data quality audit: repairs and flags invalid transactions instead of dropping them, with before/after scores."""
