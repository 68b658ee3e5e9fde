"""Structured Streaming jobs: draining delivered files, metrics history and streaming dedupe."""
