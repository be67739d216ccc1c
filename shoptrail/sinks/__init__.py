"""Sinks for warehouse and report tables, keyed serving tables, wire-format lines and the console."""
