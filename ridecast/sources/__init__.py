"""Data sources and sinks: tables, CSV files, stores and working directories."""
