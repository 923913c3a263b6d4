"""Ingesting delivered files and merging them into stored tables."""
