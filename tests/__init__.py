"""Tests for the aerolake library."""
