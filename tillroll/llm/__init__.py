"""Preparation of text corpora for language-model training: filtering, deduplication, encoding, formatting, packing."""
