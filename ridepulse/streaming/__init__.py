"""The ride job as Structured Streaming queries, and its stream sources."""
