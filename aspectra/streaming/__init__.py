"""Structured Streaming jobs: message scoring and live report rollups."""
