"""DataFrame transformations; each takes and returns DataFrames and never collects data."""
