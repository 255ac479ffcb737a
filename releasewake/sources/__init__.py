"""Schemas, readers and writers for archives, deliveries and stored tables."""
