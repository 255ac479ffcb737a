"""Column expressions for date arithmetic, text, JSON and tail probabilities."""
