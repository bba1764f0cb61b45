"""Structured Streaming jobs that keep tables current as deliveries arrive."""
