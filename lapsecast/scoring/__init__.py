"""Derive risk bands, risk factors and recommendations from features."""
