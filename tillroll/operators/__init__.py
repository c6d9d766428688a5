"""General-purpose DataFrame operators that handle data skew and scale to any table size."""
