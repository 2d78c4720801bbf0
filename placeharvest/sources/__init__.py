"""Readers and writers for tables, file directories and the web."""
