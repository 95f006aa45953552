"""Batch jobs. Each takes DataFrames and an output path, and publishes its results as a new version."""
