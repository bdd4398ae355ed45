"""End-to-end jobs that take input DataFrames and an output folder, and persist every table they produce."""
