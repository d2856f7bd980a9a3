"""Operators for measuring TV viewing by time of day and by airing."""
