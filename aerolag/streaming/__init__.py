"""Structured Streaming versions of the ingestion, feature and scoring jobs.

Each job module has a ``start_...`` function that takes any stream and returns the running query, and an entry point
taking ``(spark, data_dir)`` that replays a stored table in micro-batches and returns the final result.

Records can arrive a year late and must still be processed, so no query uses a watermark. Every query resumes from its
checkpoint, and every write either uses Spark's exactly-once file sink or is keyed by batch name to be idempotent.
"""
