"""Source schemas, table readers, JSON payload parsers and table sinks."""
