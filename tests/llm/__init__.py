"""Tests for the corpus operators. All texts, toxic language and addresses are synthetic."""
