"""Batch analyses, implemented as functions from input DataFrames to a result DataFrame."""
