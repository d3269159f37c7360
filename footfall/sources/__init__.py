"""Readers and writers: the Parquet tables, sensor message logs, offer topics."""
