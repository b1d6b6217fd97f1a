"""Readers and writers for stored tables, interchange formats and topics."""
