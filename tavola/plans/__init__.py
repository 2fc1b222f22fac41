"""Query entry points: each takes ``(spark, folder)`` with the input tables and returns a DataFrame."""
