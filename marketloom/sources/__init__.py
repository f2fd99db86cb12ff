"""Readers and writers for topics, catalog and denylist files, archives and result tables."""
