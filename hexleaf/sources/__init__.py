"""Readers and writers for input tables, stored tables, raster files and the run log."""
