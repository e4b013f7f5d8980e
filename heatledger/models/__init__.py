"""Models fitted to the readings: faults, forecasts, locations, daily cycles, anomalies and weather."""
