"""Pipeline jobs that read, write and validate data at caller-supplied paths."""
