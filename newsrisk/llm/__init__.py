"""Operators that prepare a table of documents as training data for language models.

Each takes a DataFrame with ``doc_id`` and ``text``. Nothing else in the library depends on this package.
"""
