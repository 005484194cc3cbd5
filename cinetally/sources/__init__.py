"""Schemas and readers for stored tables, raw input lines and text files."""
