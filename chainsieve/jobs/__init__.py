"""Batch jobs. Each takes an input and an output directory, writes tables and reports the results."""
