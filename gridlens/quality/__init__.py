"""Completeness, consistency and outlier checks for the fact tables, which have no enforced constraints."""
