"""Preparing text corpora for language-model training.

Operators over a table of documents (``doc_id``, ``text``) or of vectors:
filtering by quality rules and by a trained classifier, near-duplicate and
repeated-passage removal, tokenisation, token files, packing into training
sequences, sharding, and nearest-neighbour search.
"""
