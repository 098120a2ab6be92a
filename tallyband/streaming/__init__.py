"""Structured Streaming jobs that process feed files as they arrive.

Each ``start_`` function takes streams from ``arrivals.read_feed_stream`` and returns its running queries. Without an
``interval``, the queries process all available data and stop. When restarted with the same output path, they resume
from their checkpoints without losing or duplicating rows.
"""
