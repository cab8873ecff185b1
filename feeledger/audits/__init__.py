"""Data quality checks for exports, staged lines and posted ledgers."""
