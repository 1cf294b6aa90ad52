"""Shared column expressions for labels, numbers, text and timestamps."""
