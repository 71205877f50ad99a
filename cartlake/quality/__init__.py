"""Data quality reports on the raw data: issues, their frequency and possible fixes."""
