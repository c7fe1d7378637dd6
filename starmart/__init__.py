"""Starmart turns flat sales files into a star schema: landing folder, bronze table, gold tables, warehouse."""

__version__ = "0.1.0"
