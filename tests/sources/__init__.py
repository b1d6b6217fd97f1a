"""Tests for file formats, messages and topics."""
