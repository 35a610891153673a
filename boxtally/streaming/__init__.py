"""Structured Streaming jobs that update KPIs incrementally, with exactly-once results across restarts."""
