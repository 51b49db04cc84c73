"""Preparing text corpora for language-model training.

Each module holds one operator over tables of documents, pages or vectors:
quality and language classifiers, near-duplicate groups, cross-document line
rules, licence scans, mixing, packing, sharding, main-text extraction and
nearest-neighbour search. ``queries`` applies them to stored tables.
"""
