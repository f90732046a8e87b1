"""Writers for Parquet folders, catalog tables, JDBC tables and CSV stages."""
