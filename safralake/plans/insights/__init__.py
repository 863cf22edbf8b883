"""Analyses that combine the fact tables: the panel dataset, indicators, rankings and models."""
