"""Analyses of generation, demand, prices and trade that go beyond the published reports."""
