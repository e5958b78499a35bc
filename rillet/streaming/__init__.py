"""Structured Streaming jobs: incremental refresh, landing and cleaning."""
