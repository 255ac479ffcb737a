"""Reusable DataFrame transformations, from release calendars to graph algorithms."""
