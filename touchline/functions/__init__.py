"""Column expressions for parsing landing-zone text and drawing repeatable random values."""
