"""Batch jobs that chain operators and write their tables to an output folder."""
