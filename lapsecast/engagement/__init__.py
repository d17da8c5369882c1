"""Engagement reports: active users, declining activity, and label quality of training cutoffs."""
