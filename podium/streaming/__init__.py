"""Structured Streaming jobs that incrementally update tables as speeches arrive.

Each job is a function that takes a stream and a target directory and returns the running query.
Its `stream_...` wrapper replays a stored delivery through it and returns the final table. No job
sets a watermark, because speeches can arrive years late and must still be counted. State is either
bounded by key cardinality or stored in Parquet tables, from which each micro-batch reads only the
partitions it needs.
"""
