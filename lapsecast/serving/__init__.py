"""Serve requests from published predictions and log the predictions served."""
