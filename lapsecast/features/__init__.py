"""Point-in-time features and the dropout label."""
