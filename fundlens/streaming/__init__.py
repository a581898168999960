"""Structured Streaming jobs over the trade change feed, and the
day-at-a-time incremental AUM run."""
