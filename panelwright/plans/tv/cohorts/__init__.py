"""Cohorts defined by viewing behaviour, and reports on their subsequent viewing."""
