"""Accessors for an event's repeated key/value parameters.

Keys may be duplicated or null, so the array is never converted to a map. Lookups use the position in
the key array: unlike `filter` and other higher-order functions, this stays inside whole-stage
code generation, where the array is read in place from the Parquet batch.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAMS = "event_params"
PARAM_KEYS = "event_params.key"


def _index_of(key: str, entries: Column) -> Column:
    return F.array_position(entries["key"], key).cast("int") - 1


def _get_string_param(key: str, entries: Column) -> Column:
    return F.get(entries, _index_of(key, entries))["value"]["string_value"]


def _get_numeric_param(key: str, field: str) -> Column:
    # Selecting the field before indexing lets Parquet prune the string values, which make up most of the table.
    return F.get(f"{PARAMS}.value.{field}", _index_of(key, F.col(PARAMS)))


@cache
def param(key: str) -> Column:
    """Return the string value of the first entry with this exact key, even if that value is null."""
    return _get_string_param(key, F.col(PARAMS))


@cache
def greatest_param(key: str) -> Column:
    """Return the maximum string value, in code point order, across all entries with this exact key."""
    has_duplicates = (
        F.array_size(PARAMS) - F.array_size(F.array_remove(PARAM_KEYS, key)) > 1
    )
    max_value = F.when(
        has_duplicates, _get_string_param(key, F.sort_array(PARAMS, asc=False))
    ).otherwise(param(key))
    return F.when(F.array_contains(PARAM_KEYS, key), max_value)


@cache
def integer_param(key: str) -> Column:
    """Return the integer value of the first entry with this exact key."""
    return _get_numeric_param(key, "int_value")


@cache
def numeric_param(key: str) -> Column:
    """Return the numeric value of the first entry with this key, from either `int_value` or `double_value`."""
    return F.coalesce(
        integer_param(key).cast("double"), _get_numeric_param(key, "double_value")
    )


@cache
def param_count() -> Column:
    """Return the number of entries, or 0 for a null array."""
    return F.coalesce(F.array_size(PARAM_KEYS), F.lit(0))


@cache
def has_repeated_key() -> Column:
    """Check whether any non-null key occurs more than once."""
    keys = F.array_compact(PARAM_KEYS)
    return F.array_size(F.array_distinct(keys)) < F.array_size(keys)
