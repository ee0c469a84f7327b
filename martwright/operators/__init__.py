"""General-purpose DataFrame algorithms that preserve parallelism under key skew."""
