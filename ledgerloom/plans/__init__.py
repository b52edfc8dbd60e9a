"""Loads composed from operators: staging, model, mart, reports and whole-warehouse runs."""
