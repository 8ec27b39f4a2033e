"""Structured Streaming jobs.

Changes can be backdated by years, so these jobs set no watermark and never drop late data.
Results are independent of read order and micro-batch boundaries.
"""
