"""Training, validating, comparing and registering dropout models."""
