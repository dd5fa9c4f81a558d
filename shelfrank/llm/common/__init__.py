"""Shared utilities for corpus operators: reading documents, tokenizing, and shuffling and staging intermediate rows."""
