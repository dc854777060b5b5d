"""Table-level review operators; each takes and returns DataFrames."""
