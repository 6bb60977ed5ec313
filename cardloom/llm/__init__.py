"""Operators that turn crawled pages, documents and conversations into training data.

Nothing else in the library depends on this package. ``jobs`` applies the operators to stored tables.
"""
