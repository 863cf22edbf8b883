"""Data quality reports that span several sources."""
