"""Readers and writers for source extracts, the landing folder, lake tables and the warehouse."""
