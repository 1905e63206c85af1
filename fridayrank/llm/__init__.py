"""Operators that turn a large text corpus into training data for language models.

Each module implements one operator, and ``jobs`` applies them to the tables in an input directory.
Nothing outside this subpackage depends on it.
"""
