"""Reusable relational operators, grouped by family.

Every operator takes and returns DataFrames; column names and thresholds are
parameters.  Operators stay lazy unless their docstring says they run a small
scalar job (for example to find exact quantile cut points).
"""
