"""Order data sources: Parquet tables, CSV files, workbooks and the paginated order API."""
