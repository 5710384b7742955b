"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to the
standard tables. Nothing else in the library depends on this subpackage.
"""
