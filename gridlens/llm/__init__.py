"""Operators that turn a raw text corpus into training data: filtering, deduplication, scoring and tokenisation.

Each takes a DataFrame of documents with the columns ``doc_id`` and ``text``. Nothing else in the library imports
this package.
"""
