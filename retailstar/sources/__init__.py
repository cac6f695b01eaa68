"""Readers and writers: feed tables, landing JSON Lines, Parquet, JDBC."""
