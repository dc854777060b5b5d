"""Streaming ingest, standing searches and incremental indexes."""
