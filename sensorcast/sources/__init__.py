"""Table schemas, readers, payload flattening and sinks."""
