"""Data sources: dataset directories, DataFrames, and databases."""
