"""Data quality checks: source profiling, cleaning impact and reconciliation of totals."""
