"""Data quality and reconciliation jobs for the sources and the warehouse."""
