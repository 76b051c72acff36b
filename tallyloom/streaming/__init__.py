"""Structured Streaming versions of ingestion, delivery checks and the headline rate."""
