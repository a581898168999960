"""Operators Spark has no single call for, built from DataFrame operations:
as-of lookup, ordered gap filling, exact positions in large groups and hash
sampling."""
