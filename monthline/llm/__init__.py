"""Operators that turn a raw text corpus into training data.

Each module holds one operator; ``queries`` applies them to the tables
``documents``, ``labels`` and ``benchmark``. Nothing else in the library
imports this package.
"""
