"""Incremental Structured Streaming jobs. Each run processes all new files, then stops."""
