"""Batch jobs that write tables.

Each job takes input DataFrames and an output ``Store``, and returns a small report. It
commits once, so an interrupted run changes nothing and is safe to retry.
"""
