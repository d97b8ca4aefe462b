"""Relational building blocks, each a function of DataFrames returning a DataFrame."""
