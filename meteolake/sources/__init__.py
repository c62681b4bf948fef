"""Readers and writers for the station data sources."""
