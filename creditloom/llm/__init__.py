"""Text corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Reporting operators
return ``doc_id`` and their own columns, one row per input row. Filtering and rewriting operators return the input
columns. Extra input columns may therefore have any name. Nothing else in the library depends on this package.
"""
