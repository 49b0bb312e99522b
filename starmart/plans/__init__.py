"""Reports and loads composed from the operators; each takes and returns DataFrames."""
