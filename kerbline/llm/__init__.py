"""Operators that turn a raw text corpus into training data for language models.

Each operator is a module whose functions take and return DataFrames; `queries` applies them to the corpus
tables. Most scan their input more than once instead of persisting the text, so pass a materialized table
or a cheap, deterministic view of one.

Nothing outside this package imports it, so the rest of the library works without it.
"""
