"""Readers and writers: landed tables, message topics and stored tables."""
