"""Preparation of training text for language models: counts, filters, deduplication, scoring and packing."""
