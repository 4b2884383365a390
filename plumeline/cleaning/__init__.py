"""Clean raw daily deliveries and load them into the clean table."""
