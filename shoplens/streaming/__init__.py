"""Structured Streaming jobs with replay-safe, append-only outputs."""
