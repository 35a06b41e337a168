"""Runnable jobs over a landing folder: each takes (spark, folder) and returns a DataFrame."""
