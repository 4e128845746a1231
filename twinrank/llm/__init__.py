"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Both columns may contain
duplicates or nulls; each operator documents how it handles them. No other part of twinrank imports
this package.
"""
