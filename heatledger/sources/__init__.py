"""Data sources and table storage for sensor readings."""
