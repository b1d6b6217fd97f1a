"""CO2 emissions of rides."""
