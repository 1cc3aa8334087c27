"""Preparing text corpora for language-model training: scoring, filtering, deduplication, masking and mixing."""
