"""Operators that turn raw text and web pages into training data for language models.

Nothing else in the library imports this subpackage. Unless documented otherwise, documents are
rows with an integer ``doc_id`` and a ``text`` column; other columns may have any name.
"""
