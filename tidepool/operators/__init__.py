"""Table operators: flatten, rank and deduplicate, merge, checks, analytics building blocks."""
