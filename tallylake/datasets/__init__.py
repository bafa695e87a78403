"""Curated datasets: cleaned, pre-joined views with business metadata for each column."""
