"""Data quality checks for missing, invalid, duplicate or unreported feed and master data."""
