"""Archive maintenance: validation, profiling, merging and repartitioning."""
