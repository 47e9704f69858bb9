"""Session utilities used by every layer: parallelism, file system access and shared storage."""
