"""Structured Streaming jobs: upserts, exact-copy removal, event-time windows,
sessions, status changes and the continuously maintained payment overview."""
