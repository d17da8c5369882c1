"""Accuracy monitoring for served predictions and drift detection for their inputs."""
