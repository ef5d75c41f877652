"""Corpus preparation for language-model training: filtering, deduplication, screening, packing."""
