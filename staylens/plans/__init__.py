"""Batch jobs that read their inputs, combine operators and publish the results.

Every job is safe to rerun after an interruption at any point.
"""
