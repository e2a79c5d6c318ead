"""Structured Streaming jobs that incrementally update tables as orders and scores arrive.

Order lines can arrive months late, so no job uses a watermark. Results are independent of arrival order,
micro-batch boundaries and restarts.
"""
