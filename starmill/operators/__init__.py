"""Generic DataFrame operators, independent of the sales domain.

To avoid skew, no operator sends all rows of a key to a single task. Operators that apply the same
logic to every column of a wide table use SQL strings, which build much faster than Column objects.
"""
