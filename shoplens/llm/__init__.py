"""Preparing text corpora for training: deduplication, filtering, formatting, tokens and packing."""
