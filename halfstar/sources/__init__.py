"""Readers and writers for input tables, zip archives, delimited text, job outputs and scratch space."""
