"""Table schemas, plus readers and writers for Parquet and CSV tables, reports and upserted tables."""
