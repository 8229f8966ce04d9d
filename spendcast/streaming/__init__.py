"""Structured Streaming jobs: incremental revenue, first purchases, totals,
deduplicated daily revenue, raw-log ingestion and what-if scoring."""
