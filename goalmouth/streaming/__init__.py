"""Streaming jobs that update tables incrementally as rows arrive.

Every job produces the same result regardless of row order or micro-batch boundaries. There are no watermarks:
providers deliver and revise matches months after they were played, so late data is always accepted.
"""
