"""Operators for website, app and online ad contacts."""
