"""Readers and writers: Parquet tables with declared schemas, JDBC, validated loads."""
