"""Spatial analyses: area rollups, nearest neighbours, grid interpolation and regional events."""
