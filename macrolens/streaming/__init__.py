"""Structured Streaming versions of the incremental jobs.

Each job reads a table folder as a file stream, processes it in
micro-batches and keeps its results in tables under a state folder. The
stream checkpoint records which input files were processed, and every
per-batch write is idempotent, so restarting after a stop replays at most
one batch and leaves the same final tables.
"""
