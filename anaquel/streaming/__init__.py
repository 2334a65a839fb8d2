"""Structured Streaming jobs that update tables incrementally as changes, assets and files arrive.

Each ``start_*`` function takes a streaming DataFrame and a store, and returns the running query.
Keyword arguments configure the trigger, such as ``availableNow=True``. A query restarted on the
same store resumes where it left off.
"""
