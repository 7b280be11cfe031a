"""DataFrame operators: each takes and returns DataFrames and never acts on data."""
