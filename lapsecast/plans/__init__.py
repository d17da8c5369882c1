"""End-to-end jobs that chain extraction, features, training and scoring."""
