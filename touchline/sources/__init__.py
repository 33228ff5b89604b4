"""Data sources and sinks: tables, match files, topics and updatable tables."""
