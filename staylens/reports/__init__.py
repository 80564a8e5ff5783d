"""Presentation layer for the analyses: one set of sorted rows per registry entry, with formatted percentages.

Analyses stay numeric and keyed by dataset. Reports only add labels, formatting and row numbers.
"""
