"""Readers: landed tables, text and JSON files, file and topic streams."""
