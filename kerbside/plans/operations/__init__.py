"""Service health: ride status, speed, satisfaction and demand over time."""
