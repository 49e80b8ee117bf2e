"""Column expressions for the text, numbers and compositions found in shop data."""
