"""Preparation of text corpora for training language models.

Each module holds one operator with its own interface over DataFrames, next to
the query that applies it to a folder of tables.
"""
