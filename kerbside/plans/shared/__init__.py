"""SQL definitions of intermediate tables shared by multiple jobs."""
