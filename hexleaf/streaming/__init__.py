"""Structured Streaming jobs that incrementally update the lake's tables.

Scenes can arrive months late and be reprocessed, so these jobs use no watermark and never drop late data. Each job
produces the same tables regardless of input order and batching, and replaying a batch is idempotent.
"""
