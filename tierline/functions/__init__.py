"""Column expressions: interval text, calendar grids, period overlap, names."""
