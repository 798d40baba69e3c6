"""Queries that process feeds incrementally.

Each message counts exactly once, even if duplicated or late. Results are independent of batch boundaries and restarts.

Each query takes an optional ``state`` directory. Rerunning with the same directory processes only new data and
work left unfinished by a failed run. If it is omitted, the query starts with fresh state in shared storage.
"""
