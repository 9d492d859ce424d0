"""Structured Streaming jobs: incremental loads, merges, running counts, enrichment."""
