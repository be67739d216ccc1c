"""Reusable DataFrame transformations used to build the analyses."""
