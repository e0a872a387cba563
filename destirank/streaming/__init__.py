"""Structured Streaming jobs that update stored tables with exactly-once semantics across restarts.

None of them uses a watermark, because their all-time totals must include arbitrarily late data.
"""
