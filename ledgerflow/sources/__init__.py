"""Readers: archived or live message topics, stand-in topic tables, CSV and JSON files."""
