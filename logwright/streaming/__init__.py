"""Structured Streaming jobs that publish, consume and summarise logs."""
