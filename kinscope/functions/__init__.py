"""Column expressions for text, typed values, scores and vectors."""
