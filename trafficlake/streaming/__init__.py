"""Structured Streaming jobs: archiving the topic, live KPIs and alerts."""
