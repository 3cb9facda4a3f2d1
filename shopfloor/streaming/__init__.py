"""Structured Streaming jobs over the live telemetry streams."""
