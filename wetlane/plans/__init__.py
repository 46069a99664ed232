"""Transformation layers from raw text to the wide accident table, and the job that runs them."""
