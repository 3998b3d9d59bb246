"""Compositions and jobs: the weekly report, outbox writes, bar upserts and ingest."""
