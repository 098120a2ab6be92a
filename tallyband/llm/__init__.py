"""Corpus preprocessing for language-model training: filtering, deduplication, search, tokenization and packing.

Documents are tables with ``doc_id`` and ``text``; embeddings are tables with ``vec_id`` and ``embedding``. Nothing
else in the library depends on this package.
"""
