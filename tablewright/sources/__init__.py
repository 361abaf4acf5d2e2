"""Data I/O: table schemas, file sources, table sinks and versioned snapshots."""
