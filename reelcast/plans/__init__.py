"""Batch jobs. Each takes its inputs as DataFrames and publishes its results under an output path."""
