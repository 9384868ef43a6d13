"""General-purpose DataFrame operators that preserve parallelism under data skew."""
