"""Preparation of language-model training data: filters, searches and formatting.

Each module holds one operator with its own general interface and, beside it,
the thin job that applies the operator to the whole table it is meant for.
"""
