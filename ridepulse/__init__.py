"""ridepulse: windowed analytics over a feed of JSON ride messages, on Spark.

The package validates and decodes message payloads, keeps pickups and
dropoffs, counts and sums them over tumbling windows (optionally counting
each ride once per window), appends the results to tables, and audits the
stored tables.  Every step is a DataFrame transformation, so the same code
serves a Structured Streaming job and a batch backfill.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks"]
