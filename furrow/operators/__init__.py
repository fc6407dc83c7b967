"""Operators by family: each is a function from DataFrames to a DataFrame over whole tables."""
