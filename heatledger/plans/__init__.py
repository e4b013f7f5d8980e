"""Named reports over a data folder. Each takes ``(spark, folder)`` and returns a DataFrame."""
