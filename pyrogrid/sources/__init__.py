"""Readers and writers: landed tables, files, forecast responses, GeoJSON and CSV."""
