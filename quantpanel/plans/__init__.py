"""Named jobs: each ``run_*`` function takes (spark, base_dir) and returns the
result DataFrame of one job over the tables stored in ``base_dir``.  Module
constants ending in ``_SQL`` state the same results in plain SQL (DuckDB
dialect, tables registered as views under their names) for testing."""
