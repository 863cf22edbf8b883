"""Readers for the raw inputs and writers for tables and databases."""
