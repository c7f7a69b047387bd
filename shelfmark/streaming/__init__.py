"""Structured Streaming forms of the cataloguing jobs."""
