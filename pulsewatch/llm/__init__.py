"""Corpus preparation for language-model training: deduplication, cleaning, search and mixing."""
