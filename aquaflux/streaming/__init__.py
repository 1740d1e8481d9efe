"""Structured Streaming jobs: land the broker stream into bronze, load it
into silver, keep the daily and alert rollups current, and score readings as
they arrive. Every job keeps its progress in a checkpoint folder and can be
stopped and restarted from it without losing or repeating rows."""
