"""Readers for the feeds and writers for tables, scratch data and exports."""
