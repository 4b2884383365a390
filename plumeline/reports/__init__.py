"""Reports on the clean daily table and on stored observations."""
