"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ...) or embeddings, and the query that applies it to a whole table.
Nothing else in the library imports this package.
"""
