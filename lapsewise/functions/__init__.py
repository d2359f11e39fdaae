"""Column expressions shared by the operators: bands, statistics and serialized explanations."""
