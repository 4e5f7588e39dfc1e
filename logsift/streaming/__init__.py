"""Incremental reports over arriving files, with Structured Streaming.

Each job reads a landing folder of line files as a stream with a declared
schema, keeps its progress and running totals in a checkpoint folder, and
writes to a result folder.  Stopping and restarting a job with the same
checkpoint neither loses nor double-counts a file.
"""
