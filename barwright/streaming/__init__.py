"""Structured Streaming jobs.

Corrections can arrive months late and must still be applied, so no job uses a watermark to drop late
data. Each job converges to the equivalent batch result over all its input, regardless of arrival order.
"""
