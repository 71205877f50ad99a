"""Readers for database tables, file drops and the shop's raw Parquet tables."""
