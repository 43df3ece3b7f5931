"""Structured Streaming versions of the jobs. Each takes a stream and a warehouse, and returns the running query.

Without an `interval`, a job processes the available data and stops; with one, such as "1 minute", it keeps
running. A restarted job resumes from its checkpoint. Late data is always accepted, so there are no watermarks.
"""
