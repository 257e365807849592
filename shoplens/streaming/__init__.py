"""Streaming versions of the pipeline's queries (Structured Streaming)."""
