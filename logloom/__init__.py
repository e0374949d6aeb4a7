"""Spark jobs for telecom logs and forum exports: ingest, search, join, sessionize, index and summarize."""

__version__ = "0.1.0"
