"""Streaming tests: micro-batching, restarts and late data."""
