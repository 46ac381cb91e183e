"""Relational, quality and approximate operators on DataFrames."""
