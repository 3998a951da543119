"""Readers and writers for published feeds, the raw zone and lake tables."""
