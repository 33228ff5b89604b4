"""Column expressions for event classification, pitch location, formatting and serialization."""
