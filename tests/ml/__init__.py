"""Tests for the ML models, using brute-force references and synthetic data with known structure."""
