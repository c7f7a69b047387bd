"""Whole jobs over a folder of tables, one function per catalogue query."""
