"""Readers and writers: input tables, raw downloads, published files and stored tables."""
