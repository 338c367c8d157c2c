"""Structured Streaming jobs that incrementally update stored tables.

Device data can arrive hours or days late, so these jobs use no watermarks: a late row updates the
stored result. Results are independent of arrival order, batch size and restarts.
"""
