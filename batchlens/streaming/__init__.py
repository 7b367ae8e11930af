"""Structured Streaming jobs that keep results current while input files keep arriving.

Each job reads a landing folder with the file stream source (an explicit schema, progress kept in a
checkpoint, each file counted once across restarts), maintains its aggregate in Spark's state
store, and publishes each micro-batch's updated rows to a changelog table.  ``current_view`` reads
the changelog back as the latest row per key.
"""
