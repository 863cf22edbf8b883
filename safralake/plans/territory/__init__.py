"""Municipality boundaries, dimension table, land cover and neighbours."""
