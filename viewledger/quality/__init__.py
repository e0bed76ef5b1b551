"""Data quality checks for coverage, consistency and daily job health."""
