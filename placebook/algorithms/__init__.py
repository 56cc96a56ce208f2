"""Domain-independent distributed join and graph algorithms."""
