"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames and the query that applies it to
the tables of a folder.  ``word_hashes``, ``text_batches``, ``components`` and ``staging`` are
shared helpers.
"""
