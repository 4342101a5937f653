"""Storage I/O for input tables, CSV deliveries, reports and persisted tables."""
