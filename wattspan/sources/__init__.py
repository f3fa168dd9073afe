"""Readers and writers for input tables, wide text files, versioned tables and stored models."""
