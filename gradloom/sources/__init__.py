"""I/O for tables with declared schemas, record files, version stores, logs and scratch space."""
