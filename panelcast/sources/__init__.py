"""Readers and writers for tables with declared schemas, CSV files, delivery directories and tables that support merges."""
