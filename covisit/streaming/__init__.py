"""Structured Streaming variants of the daily jobs.

All of them read tracker lines as they arrive, keep their progress in a
checkpoint folder and write sinks that tolerate a replayed micro-batch, so a
stop and restart neither loses nor double-counts a line.
"""
