"""Readers and writers for CSV files, catalog tables, committed batches, SQL and JDBC."""
