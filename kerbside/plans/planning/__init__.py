"""Comparisons of observed metrics with forecasts from the planning curves."""
