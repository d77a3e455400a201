"""Readers and writers: trip Parquet, CSV text, zones, landing, snapshots."""
