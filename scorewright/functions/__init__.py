"""Column-expression builders: model sums and probabilities, SQL-text checks, run settings."""
