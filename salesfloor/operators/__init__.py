"""Reusable table operators, each a composition of DataFrame operations."""
