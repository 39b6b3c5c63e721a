"""Data I/O: explicit schemas, input formats, output sinks and shared storage."""
