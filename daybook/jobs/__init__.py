"""Batch jobs. Each takes DataFrames and an output folder, and writes named tables inside that folder."""
