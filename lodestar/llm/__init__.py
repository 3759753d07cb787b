"""Operators that prepare text for training language models.

Each module holds one operator: a function over DataFrames with its own
parameters. ``jobs`` applies them, with the settings used in production, to
the tables of a folder.
"""
