"""Data sources and storage: input tables, the landing area and persisted tables."""
