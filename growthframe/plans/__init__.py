"""Analytics jobs, one module per domain."""
