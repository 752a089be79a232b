"""Readers and writers for raw feeds, prize sheets, the Parquet warehouse and JDBC databases."""
