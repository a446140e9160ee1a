"""Readers, declared schemas, validation and quarantine of the raw input tables."""
