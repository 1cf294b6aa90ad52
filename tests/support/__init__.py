"""Shared test utilities: row builders, edge-case tables and comparison helpers."""
