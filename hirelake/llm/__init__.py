"""Operators that turn web pages and documents into training data for language models.

Per-document operators are column functions, so they need no shuffle and cannot collide with the
caller's column names. Cross-row operators take and return a DataFrame, and read only the columns
that the caller specifies.
"""
