"""Fixed-schema readers for the shop tables."""
