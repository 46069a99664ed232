"""Incremental table maintenance for corrections, new source files and refetched weather."""
