"""Streaming jobs that incrementally update tables from a landing directory of customs files."""
