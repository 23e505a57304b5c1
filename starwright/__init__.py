"""Build, refresh, audit and report on a star-schema sales warehouse with PySpark."""
