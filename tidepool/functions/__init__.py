"""Column expressions: time parsing and formatting, text matching and extraction."""
