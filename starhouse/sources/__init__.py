"""Readers and writers: raw tables, CSV shards, text logs and warehouse tables."""
