"""Readers: subject tables, delimited yearly files, landed archives, catalog pages."""
