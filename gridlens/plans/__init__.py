"""Batch write jobs that initialise, load, update and publish from a store."""
