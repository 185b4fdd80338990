"""Readers and writers for the input tables and event transport formats."""
