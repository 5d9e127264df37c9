"""Readers and writers: declared-schema tables, CSV folders, validated ingest."""
