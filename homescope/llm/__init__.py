"""Operators for preparing language-model training data.

Each module holds one operator with its own interface, which takes and returns
DataFrames; ``jobs`` applies them to the stored tables.
"""
