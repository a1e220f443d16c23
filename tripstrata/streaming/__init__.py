"""Incremental jobs built on Structured Streaming.

Each job takes a stream, a target path and a checkpoint directory. It processes the data that has arrived
since its last run and returns, so it can be scheduled at any frequency. Watermarks are not used:
trips can arrive weeks late or be dated years in the future, and none of them may be dropped.
"""
