"""Structured Streaming jobs that process files as they land.

No job uses a watermark: records arrive weeks late, and one meter with its clock set to 2037 would
advance the watermark past every other trip. Per-record state is therefore kept in Parquet, and only
per-hour and per-slot aggregates live in Spark's state store. Every write is idempotent, which
together with checkpointing gives exactly-once semantics.
"""
