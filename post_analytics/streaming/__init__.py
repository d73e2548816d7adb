"""Structured Streaming jobs over landed statuses and stored scores.

Every job takes its checkpoint and output folders as arguments, so a restart
with the same folders resumes where it stopped: file sources record which
files they have read, and sinks are exactly-once (the file sink's log, or
the batch-keyed upsert sink in :mod:`post_analytics.streaming.sinks`).
Jobs default to the project's one-minute trigger; pass
``{"availableNow": True}`` to process what has landed and stop.
"""
