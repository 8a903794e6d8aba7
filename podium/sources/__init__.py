"""Readers and writers for the competition tables and delivered files."""
