"""Jobs: functions of (spark, data_dir) returning a DataFrame, with reference
SQL (DuckDB, over the same tables) beside those whose result SQL can state."""
