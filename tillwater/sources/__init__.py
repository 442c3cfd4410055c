"""Readers and writers: tables, landed CSV files, feeds, exports and databases."""
