"""Readers and writers of the lake: landed pages, silver folders, curated snapshots, sinks."""
