"""Operators that turn a collection of documents into training data for language models.

A document table has an integer ``doc_id`` column and a ``text`` column. Nothing else in the library
depends on this subpackage.
"""
