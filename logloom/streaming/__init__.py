"""Structured Streaming jobs that update tables incrementally.

Each job takes a streaming DataFrame from any source and stores its tables and checkpoint in its
own folder. Its output is independent of input order, micro-batch boundaries
and restarts.
"""
