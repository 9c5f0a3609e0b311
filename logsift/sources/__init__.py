"""Sources: parquet tables, raw log files and their exports."""
