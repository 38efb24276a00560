"""Column expressions: text cleaning, local time, statistics helpers."""
