"""Soil carbon: the yearly table, its change over the study period and its averages."""
