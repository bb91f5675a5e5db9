"""Preparing text, pages and embeddings as training data for language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``
of a source folder.
"""
