"""Structured Streaming jobs.

Every job reads a topic as a stream, keeps its progress (offsets, watermark
and aggregation state) in a checkpoint folder of its own, and writes to a
stored table.  Restarting a job with the same checkpoint continues after the
last committed micro-batch, so no record is lost and no row is written twice.
"""
