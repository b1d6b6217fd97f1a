"""Audits and fraud detection."""
