"""Structured Streaming jobs over landed payloads and restated bars."""
