"""Structured Streaming jobs that process page snapshots as they arrive from the crawler."""
