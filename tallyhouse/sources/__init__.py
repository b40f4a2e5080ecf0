"""Readers and writers for input tables, the landing directory and the warehouse."""
