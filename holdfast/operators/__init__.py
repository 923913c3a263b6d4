"""Transformations from DataFrames to DataFrames or fitted state, independent of storage paths."""
