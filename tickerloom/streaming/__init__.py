"""Structured Streaming jobs that incrementally update stored tables.

Bars can arrive months late and must still be processed, so no watermark is safe and executor state could never be
evicted. Each job therefore persists its state in partitioned Parquet tables, and a micro-batch recomputes only
the affected keys. It reads the output of earlier batches and writes one partition under its own batch ID.
Replays are idempotent because they write only the missing output. Together with Spark's offset checkpointing,
this gives exactly-once semantics.
"""
