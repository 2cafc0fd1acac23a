"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of texts; ``jobs`` applies the
operators to the tables ``documents`` and ``pages`` of a folder.  Nothing
outside this package imports it.
"""
