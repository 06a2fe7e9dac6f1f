"""Operators for preparing training text: cleaning, deduplication, scanning, search, tokenising and packing."""
