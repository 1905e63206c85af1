"""Input table readers, CSV I/O, and ingestion from the two external services."""
