"""Structured Streaming jobs over arriving feature usage and subscription deliveries.

Every job keeps its progress in a checkpoint folder and writes through an
idempotent or exactly-once sink, so it can be stopped at any point and
restarted without losing or doubling rows.
"""
