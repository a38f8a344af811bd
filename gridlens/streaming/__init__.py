"""Streaming jobs that update tables incrementally as files arrive.

Backfills deliver rows that are years late, so these jobs use no watermarks and never drop late data. Unbounded
state is kept in the output tables rather than in executor memory.
"""
