"""Operators that turn crawled text into training data for language models.

Nothing else in the library imports this package. Its operators take DataFrames; :mod:`aerolake.llm.jobs` applies
each of them to the tables in a data directory.
"""
