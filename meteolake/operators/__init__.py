"""Batch analytics over station data; every function is DataFrame -> DataFrame."""
