"""Readers for recorded tables, capture files and live streams."""
