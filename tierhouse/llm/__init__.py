"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents or vectors: tokenization,
language identification, nearest-neighbour search, sharding, fingerprints, secret
scans, near-duplicate and repeated-passage removal, sequence packing and licence
scans.  ``jobs`` applies them to a folder of tables.
"""
