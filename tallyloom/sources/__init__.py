"""Readers and writers for text directories, input tables, local lists and stored tables."""
