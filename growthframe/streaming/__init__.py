"""Structured Streaming jobs: session ingest, hourly revenue, sliding-window active users.

Each stream uses ``foreachBatch`` sinks that write per-batch folders keyed by the
batch id, so a batch replayed after a restart overwrites exactly what it wrote
before: output is exactly-once together with the stream checkpoint.
"""
