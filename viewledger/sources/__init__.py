"""Readers and writers for the APIs, the landing directory, load files and the warehouse."""
