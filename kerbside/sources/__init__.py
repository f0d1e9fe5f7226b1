"""Readers and writers for raw files, the lake, catalog tables and external databases."""
