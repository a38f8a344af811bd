"""Models fitted to the fact tables: forecasts, price patterns, emission factors and anomalous days."""
