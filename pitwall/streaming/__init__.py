"""Streaming versions of the ingest, conversion, best-lap, event and summary jobs."""
