"""Readers and writers for text files, message streams, catalog tables and shared scratch space."""
