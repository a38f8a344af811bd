"""Audit queries: the impact of pending edits and the history of logged edits."""
