"""Append-only table sinks with exactly-once commits per micro-batch."""
