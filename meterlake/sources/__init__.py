"""Scans and sinks: raw files, the layered lake, relational serving tables."""
