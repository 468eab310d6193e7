"""Readers and writers: the book fetch log, the stored distance file, the lookup log and stage tables."""
