"""Domain-agnostic DataFrame operators that stay parallel under data skew."""
