"""Ride outlier detection using simple statistics or an isolation forest."""
