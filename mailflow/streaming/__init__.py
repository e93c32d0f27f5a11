"""Structured Streaming versions of the pipeline: ingest, parse, dedup,
shard refresh and the live campaign summary."""
