"""Data sources and sinks: files, tables, topics, collections and the live data service."""
