"""Batch jobs that read the configured inputs, run the analyses and write the results."""
