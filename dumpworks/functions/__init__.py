"""Column expressions shared by the ingest jobs and the reports."""
