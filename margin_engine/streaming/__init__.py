"""Incremental versions of the jobs on Structured Streaming.

Each job reads a landing folder of Parquet files as a stream with a
declared schema, keeps its state in a checkpoint folder (so it can be
stopped and restarted without losing or repeating work) and maintains a
stored table.
"""
