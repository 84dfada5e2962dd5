"""Table sources with declared schemas, and file sinks."""
