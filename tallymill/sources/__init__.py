"""Readers and writers for the file formats and stored tables."""
