"""tidewater: tracking-stream analytics on Spark DataFrames and Structured Streaming.

The library decodes raw tracker messages, sensor readings and text lines,
computes tumbling-window traffic metrics, and maintains a daily member
presence table.  Every job is a DataFrame-to-DataFrame function, so the same
code runs on stored tables (batch replays and backfills) and on live streams.
"""

__all__ = ["session"]
