"""Structured Streaming jobs.

Every job takes a streaming DataFrame (a Kafka topic, or landed files for
replays), reuses the same operators as the batch jobs, checkpoints its
offsets and state, and writes results idempotently so a restarted query
neither loses nor repeats output.
"""
