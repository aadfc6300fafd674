"""Readers for typed tables, CSV downloads and shapefiles."""
