"""The release study: extract a subset, compare months and test for a shift."""
