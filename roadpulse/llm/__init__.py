"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator; ``queries`` applies them to a folder of tables.
"""
