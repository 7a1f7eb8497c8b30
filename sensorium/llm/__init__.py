"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames with ``doc_id`` and ``text`` columns (pages for web
archives) and may be used on its own; ``queries`` applies each to a folder of tables.
"""
