"""Library test suite. Requires Spark, DuckDB and the data directory set in ``TEST_DATA_DIR``."""
