"""DataFrame operators for panel analytics; each takes and returns DataFrames."""
