"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to stored tables.  Nothing outside this package imports
it.
"""
