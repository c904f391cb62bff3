"""Reusable DataFrame transformations: the equivalents of SQL keys, identity columns and merges."""
