"""Processed data partitioned into directories that teams can read independently."""
