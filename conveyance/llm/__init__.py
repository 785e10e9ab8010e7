"""Preparation of text corpora for training language models.

Each module holds one operator over a ``DataFrame`` of documents (or vectors)
and a thin query that applies it to a folder of Parquet tables.  Nothing else
in the library imports this subpackage.
"""
