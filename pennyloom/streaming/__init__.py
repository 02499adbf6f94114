"""Structured Streaming jobs that handle late data, redelivery and restarts without losing or duplicating rows."""
