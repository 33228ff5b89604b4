"""Jobs that load and rebuild stored data."""
