"""Preparation of text corpora for language-model training: duplicates, quality, leaks, secrets, sharding and packing."""
