"""Readers for the raw tables and delivered files, and writers for results."""
