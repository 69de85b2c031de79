"""Parse, clean and conform raw feed files into standardized records."""
