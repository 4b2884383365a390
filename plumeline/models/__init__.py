"""Models fitted to the daily history and live observations."""
