"""Readers for exports and settings, and writers for tables and reports."""
