"""Structured Streaming jobs: continuous reports, flight evidence and assessments."""
