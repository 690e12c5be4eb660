"""Operators that turn a document corpus into training data for language models.

Inputs have ``doc_id`` and ``text`` columns. Operators ignore columns that they don't reference, so
extra columns never cause name collisions. Null text is always treated as an empty string.
"""
