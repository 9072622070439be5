"""DataFrame operators of the catalogue; each takes and returns DataFrames."""
