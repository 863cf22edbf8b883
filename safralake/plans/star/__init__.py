"""Star schema table definitions, fact tables, and build, load and export jobs."""
