"""Session setup, shared storage and size checks used by all jobs."""
