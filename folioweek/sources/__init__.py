"""Readers, cleaners and scans of the input tables."""
