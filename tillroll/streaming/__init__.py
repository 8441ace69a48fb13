"""Structured Streaming jobs: continuously upserted current tables and live figures."""
