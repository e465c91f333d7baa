"""Readers and writers for landing files, schemas and stored tables."""
