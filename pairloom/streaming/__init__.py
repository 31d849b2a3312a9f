"""Structured Streaming jobs that incrementally maintain matches and aggregates across restarts."""
