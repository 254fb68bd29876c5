"""Streaming jobs: incremental upserts and running tallies with exactly-once state."""
