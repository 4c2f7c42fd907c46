"""Readers and writers for the stores a migration touches."""
