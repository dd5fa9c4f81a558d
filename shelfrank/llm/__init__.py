"""Text corpus preparation for language model training: archives, filters, deduplication, scoring and mixing.

Nothing else in the library depends on this package.
"""
