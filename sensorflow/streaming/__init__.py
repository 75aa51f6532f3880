"""Checkpointed Structured Streaming forms of the averaging job."""
