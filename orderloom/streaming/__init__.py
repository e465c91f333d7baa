"""Checkpointed streaming queries that update tables incrementally."""
