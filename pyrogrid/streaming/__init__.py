"""Structured Streaming jobs: landing detections, daily features and prediction refresh."""
