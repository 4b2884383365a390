"""Structured Streaming jobs for the live feed.

Every `start_` function returns running queries. If `every` is set to a trigger interval such as
`30 seconds`, they run until stopped; otherwise they process the available data and terminate. In
both modes they resume from their checkpoint.
"""
