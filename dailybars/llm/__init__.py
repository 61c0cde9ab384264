"""Operators that prepare text for training language models, as Spark jobs.

Each module holds one operator with its own interface; ``jobs`` applies them to
the tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
"""
