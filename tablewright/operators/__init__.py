"""DataFrame and table operators: builds, loads, SCD history, rollups and data quality checks."""
