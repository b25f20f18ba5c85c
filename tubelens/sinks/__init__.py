"""Writers: table replacement (Parquet folder or JDBC) and keyed upserts."""
