"""The algorithms as DataFrame operators: each takes and returns DataFrames."""
