"""Analyses of data quality, traffic, trajectories and weather, as DataFrame transformations."""
