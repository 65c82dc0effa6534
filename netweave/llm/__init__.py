"""Preparation of training text: deduplication, filtering, extraction, tokenising and scoring."""
