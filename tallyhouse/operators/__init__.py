"""General-purpose DataFrame operations that stay parallel under data skew."""
