"""Dashboard tables, transaction-level insights and cross-budget benchmarks."""
