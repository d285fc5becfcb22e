"""Operators that turn a raw document collection into training data.

Each module holds one operator over a DataFrame of documents (``doc_id``,
``text`` and, where it matters, ``lang`` and ``source``).
"""
