"""Readers and writers: fixed-schema tables, the message bus, NDJSON and fact folders."""
