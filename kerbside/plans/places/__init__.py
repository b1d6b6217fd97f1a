"""Venues, zones and trip geometry."""
