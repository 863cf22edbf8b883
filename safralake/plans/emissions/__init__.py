"""Greenhouse gas inventory jobs: profiling, the soy subset, and crop and sector time series."""
