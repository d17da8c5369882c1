"""Read, validate, load and snapshot the source tables."""
