"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents; `jobs` applies them to
the tables of a folder with production settings.
"""
