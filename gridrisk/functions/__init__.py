"""Column expressions: projections, zone keys, dates and archive key formats."""
