"""Preparation of training text: quality, duplicates, leaks, personal data, scoring, encoding and sharding."""
