"""DataFrame-to-DataFrame building blocks; each takes and returns DataFrames and chains with ``df.transform``."""
