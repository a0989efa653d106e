"""Column expressions: money arithmetic, thresholds, time and wire formats."""
