"""Preparing text corpora for language-model training: deduplication, filtering, counting, scoring and mixing."""
