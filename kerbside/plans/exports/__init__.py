"""Data transfer between topics, event logs and interchange formats."""
