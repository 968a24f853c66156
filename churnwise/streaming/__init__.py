"""Structured Streaming jobs: request scoring, the live prediction log, drift monitoring."""
