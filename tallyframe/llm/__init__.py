"""Operators that turn a raw text corpus into training data for language models.

Every operator takes and returns DataFrames. A corpus is any DataFrame with ``doc_id`` (bigint) and ``text``
columns. ``queries`` applies each operator to the tables in a data directory.
"""
