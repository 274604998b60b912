"""Structured Streaming jobs: the order processing services, and their reports and monitors.

Every ``start_*`` function returns a running ``Job``. By default it processes all available data and stops; with
``continuous=True`` it keeps running in five-second micro-batches. When restarted with the same ``checkpoint``, a job
resumes where it stopped, and replaying a batch after a failure is idempotent.
"""
