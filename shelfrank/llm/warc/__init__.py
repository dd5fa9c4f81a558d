"""Spark data source for web archives (WARC, ISO 28500) and utilities for archiving crawled pages."""
