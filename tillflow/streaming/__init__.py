"""Structured Streaming jobs.

Every ``start_`` function takes its input streams and a warehouse and returns the running query. A job runs in
five-second micro-batches or, with ``drain=True``, processes all available data and stops. It resumes from its
checkpoint, and all its writes are idempotent, so replaying a batch after a failure has no additional effect.
"""
