"""Unit tests for the operators, using hand-built rows."""
