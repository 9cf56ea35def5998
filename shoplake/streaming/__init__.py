"""Structured Streaming jobs over landed files: incremental ingestion with a
quarantine, running aggregates, watermarked windows, deduplication and the
streaming product upsert. Every query keeps its progress in a checkpoint,
so a stop and restart neither loses nor repeats a file."""
