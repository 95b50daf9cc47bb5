"""Preparation of training text: mixing, filtering, deduplication, privacy and formatting."""
