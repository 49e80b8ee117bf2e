"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a `DataStreamWriter`; the caller sets the
checkpoint location and the trigger. All sinks are idempotent, so a micro-batch can safely be
replayed after a failure.
"""
