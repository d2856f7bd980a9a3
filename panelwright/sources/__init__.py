"""Readers and writers for input tables, delivered archives, stored tables and report folders."""
