"""Structured Streaming jobs that keep stored tables up to date.

Each ``start_*`` function takes a streaming DataFrame and an output folder and returns the running query. Without an
``interval`` it processes all available data and stops; with one, such as ``"5 minutes"``, it keeps running. Checkpoints
and state are stored under the output folder, and replaying a batch after a failure is idempotent. Late data is never
dropped.
"""
