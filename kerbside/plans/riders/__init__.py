"""Rider profiles, demographics and segmentation."""
