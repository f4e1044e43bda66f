"""Reusable DataFrame -> DataFrame operators.

Each operator takes column names, stays lazy and returns typed columns, so
operators chain with ``DataFrame.transform`` and compose with a caller's own
expressions.
"""
