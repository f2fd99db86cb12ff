"""Operators that turn a text corpus into training data for language models.

Input documents have ``doc_id`` (long) and ``text`` columns. Other columns are ignored, and texts are always processed
in full. Nothing else in the library depends on this package.
"""
