"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with ``doc_id`` (bigint) and ``text`` columns. Rows with the same ID are treated as duplicates
of one document. Operators read only the columns they reference, so additional columns may have any name.

No other part of the library imports this package.
"""
