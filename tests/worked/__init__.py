"""Test jobs on small synthetic inputs against hand-computed results."""
