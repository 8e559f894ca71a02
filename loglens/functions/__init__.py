"""Column expressions: log field patterns and per-row parsing."""
