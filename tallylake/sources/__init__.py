"""Readers for raw input files, and readers and writers for lake tables."""
