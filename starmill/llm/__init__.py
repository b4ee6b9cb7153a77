"""Prepare training data for language models: extract, filter, deduplicate, tokenize and pack.

Each operator takes DataFrames and returns a DataFrame, and documents how it handles nulls, ties and
duplicate rows. Empty input always produces empty output. When an operator preserves its input
columns, an output column overwrites any input column of the same name.

Nothing else in the library depends on this package. See its README for the algorithms.
"""
