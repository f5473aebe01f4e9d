"""Readers: raw tables, CSV files, landing-zone lines and ordered samples."""
