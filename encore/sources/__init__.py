"""Readers and writers: CSV exports, JSON records and the run-partitioned result store."""
