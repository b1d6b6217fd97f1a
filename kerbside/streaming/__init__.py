"""Structured Streaming jobs.

Every ``start_*`` function takes its input streams and a :class:`runtime.SinkConfig`, and returns a running
:class:`runtime.StreamJob`. A job restarted with the same sink config resumes without losing or duplicating rows.
"""
