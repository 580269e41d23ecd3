"""Structured Streaming jobs: continuous ingest of station and yield deliveries, and request counts."""
