"""Structured Streaming versions of the ingestion jobs.

Each ``start_*`` function starts one streaming query and returns it.  Progress
lives in the checkpoint folder passed in, so stopping a query and starting it
again with the same folder resumes where it stopped: file sources remember the
files they have read, stateful operators their state, and merges into keyed
tables are idempotent, so a batch replayed after a failure changes nothing.
Pass ``trigger={"availableNow": True}`` to process what has arrived and stop,
or e.g. ``{"processingTime": "1 minute"}`` to run continuously.
"""
