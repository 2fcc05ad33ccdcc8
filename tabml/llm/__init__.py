"""Preparing text, web pages and embeddings as training data for language models.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies the
operators to the stored tables ``documents``, ``pages``, ``embeddings`` and ``labels``.
"""
