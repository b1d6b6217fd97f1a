"""Driver performance and fleet analytics."""
