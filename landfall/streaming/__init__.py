"""Structured Streaming loads: deliveries handled as a stream of arriving files."""
