"""Readers and writers for input tables, CSV folders and incrementally updated tables."""
