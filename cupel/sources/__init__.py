"""Readers and writers for landing files, CSV exports and data lake tables."""
