"""Column expressions for field parsing, tokenization, age bucketing and report formatting."""
