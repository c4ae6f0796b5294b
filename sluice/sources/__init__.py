"""Readers and ingest jobs: raw lines in, typed rows with a ``reject_reason`` out."""
