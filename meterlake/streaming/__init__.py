"""Structured Streaming forms of the request metrics, gauges and file ingestion."""
