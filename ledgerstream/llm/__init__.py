"""Preparing text corpora for training language models.

Each module holds one operator on a DataFrame of documents or vectors;
``queries`` applies them to stored tables.
"""
