"""Operators that turn a table of documents into training data for language models.

Documents have a bigint ``doc_id`` and a ``text``. Nothing else in the library imports this package.
"""
