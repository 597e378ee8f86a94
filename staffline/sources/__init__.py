"""Readers and writers: the given Parquet tables, managed tables, CSV landing lines, JSON batches, Avro, JDBC."""
