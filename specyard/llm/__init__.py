"""Operators that prepare a corpus for training language models.

They take a table of documents with an integer ``doc_id`` and a ``text`` column. Each module documents how it handles
nulls, empty and very long texts, duplicate rows, empty tables and extra columns. Nothing outside this package imports it.
"""
