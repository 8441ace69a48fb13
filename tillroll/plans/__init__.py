"""Analyses and load jobs over the current retail tables."""
