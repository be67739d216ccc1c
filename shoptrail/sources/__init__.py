"""Data sources: file and catalog tables, streams, run parameters and synthetic load-test data."""
