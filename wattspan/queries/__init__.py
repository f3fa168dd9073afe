"""Predefined queries with default settings. Each takes a SparkSession and a data directory.

Each ``*_sql`` module holds the DuckDB reference SQL used to test the corresponding query module.
"""
