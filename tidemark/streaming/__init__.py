"""Structured Streaming jobs over the landed feed.

The feed is read as a file stream (``readStream``) with a checkpoint; each job
runs with ``trigger(availableNow=True)``: it processes whatever has landed since
its last run and stops, which is the streaming form of the hourly schedule.
"""
