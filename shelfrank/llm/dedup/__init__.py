"""Corpus deduplication: near-duplicate documents, near-duplicate paragraphs and repeated byte strings."""
