"""Explicit schemas for the usage logs and API audit sources. Schema inference is never used."""
