"""Structured Streaming jobs: reading ingestion, hourly terminal delay and request scoring.

Sinks are written per micro-batch under the batch id, so a batch replayed after a restart from the
checkpoint overwrites its own output instead of duplicating it.
"""
