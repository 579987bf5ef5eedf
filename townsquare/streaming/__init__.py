"""Structured Streaming jobs: topic subscriptions, continuous ingest and continuous intake."""
