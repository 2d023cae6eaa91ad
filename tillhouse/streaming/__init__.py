"""Structured Streaming jobs over the change feeds.

Their results do not depend on arrival order, duplicate rows, micro-batch boundaries or restarts.
"""
