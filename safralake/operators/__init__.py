"""Reusable DataFrame operators parameterized by column name."""
