"""Spatial analysis of incidents: density, hotspots, boundaries, addresses and repeat offences."""
