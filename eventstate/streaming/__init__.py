"""Continuous ingestion and refresh with Structured Streaming.

Source offsets replace the timestamp cursor, so late events are never dropped. For the same reason,
no job sets a watermark: a cancellation can reinstate a trip of any age, so state must never expire.
"""
