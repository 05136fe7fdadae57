"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to a folder of
stored tables.  Nothing else in the library imports this package.
"""
