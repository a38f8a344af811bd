"""Readers and writers: data folders, the store, landed responses, databases and scratch space."""
