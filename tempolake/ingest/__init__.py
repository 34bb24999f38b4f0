"""Incremental source-to-bronze ingestion using high watermarks."""
