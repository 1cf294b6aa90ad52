"""Structured Streaming jobs. All jobs resume after a restart and are idempotent on retry."""
