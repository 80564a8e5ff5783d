"""Column expressions for events and metrics, using only Spark built-in functions.

Columns are immutable and building one requires a JVM call, so the builders that every
job uses are memoised.
"""
