"""Directories and tables on shared storage with atomic writes."""
