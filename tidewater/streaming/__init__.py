"""Structured Streaming jobs: publishing, route sessions, hourly counters and exactly-once landing."""
