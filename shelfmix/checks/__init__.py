"""SQL statements of what some jobs return, for checking the Spark plans with DuckDB."""
