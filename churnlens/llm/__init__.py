"""Operators that prepare text corpora for training language models.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``) and the query that applies it to
the whole table of a folder. Nothing outside this subpackage imports it.
"""
