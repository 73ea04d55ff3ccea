"""End-to-end jobs. Each reads tables from a warehouse, applies operators and commits its writes atomically.

A job is called as `job(warehouse, as_of, **options)`, where `as_of` is the logical time of the run.
"""
