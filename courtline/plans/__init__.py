"""Box-score computations composed from the operators."""
