"""DataFrame operators: each takes and returns DataFrames over all runs at once."""
