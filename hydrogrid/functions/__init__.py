"""Column-level functions: coordinates, validity, units and time."""
