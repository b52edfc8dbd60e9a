"""Reusable warehouse operators: keys, merges, type-2 history, lookups, checks."""
