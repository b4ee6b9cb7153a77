"""Predefined queries. Each takes a SparkSession and a source directory and returns a DataFrame.

Queries call the library with fixed dates (see `scenario`). Those that write tables use a new
warehouse under the session's checkpoint directory. Equivalent SQL queries are in `sql/`.
"""
