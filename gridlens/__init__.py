"""Loads, audits and analyses electricity-system time series with PySpark."""
