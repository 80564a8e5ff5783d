"""Conversion analytics for a portfolio of lodging websites, on Apache Spark."""

from staylens.dates import DateRange, Grain
from staylens.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "DateRange", "Grain", "Rules"]
