"""Discover each property's shards in raw JSON Lines exports and parse their records.

Exports are stored as text files partitioned by `dataset=<dataset>/shard_name=<shard>`,
where the shard name is the property's table prefix followed by the table suffix.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.dates import DateRange
from staylens.functions.json_text import with_parsed_json
from staylens.operators.scope import get_enabled_entries
from staylens.operators.skew import repartition_by_balanced_ranges

SHARD_FOLDERS = ("dataset", "shard_name")

# Maximum number of entries to inline in a partition filter; larger registries rely on the join.
MAX_LISTED_ENTRIES = 200

# Explicit schema for each line. Numbers are read as strings because they may be quoted or unquoted.
_PARAM_SCHEMA = "struct<key: string, value: struct<string_value: string, int_value: string, double_value: string>>"
_FIELD_TYPES = {
    "event_date": "string",
    "event_timestamp": "string",
    "event_name": "string",
    "user_pseudo_id": "string",
    "user_id": "string",
    "event_params": f"array<{_PARAM_SCHEMA}>",
    "traffic_source": "struct<source: string, medium: string>",
    "geo": "struct<city: string>",
    "device": "struct<category: string>",
}
_LINE_SCHEMA = "struct<{}>".format(
    ", ".join(f"{name}: {schema}" for name, schema in _FIELD_TYPES.items())
)
_STRING_LINE_SCHEMA = "struct<{}>".format(
    ", ".join(f"{name}: string" for name in _FIELD_TYPES)
)


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(r"\A-?\d+\z"), text.try_cast("bigint"))


def _cast_param(entry: Column) -> Column:
    value = entry["value"]
    typed_value = F.struct(
        value["string_value"].alias("string_value"),
        _parse_integer(value["int_value"]).alias("int_value"),
        value["double_value"].try_cast("double").alias("double_value"),
    )
    return F.struct(
        entry["key"].alias("key"), F.when(value.isNotNull(), typed_value).alias("value")
    )


def _parse_json_permissive(json_col: Column, schema: str) -> Column:
    """Parse a JSON string with the given schema, using null for any part that does not match."""
    if schema.startswith("array<"):
        element_schema = schema.removeprefix("array<").removesuffix(">")
        elements = F.when(
            json_col.startswith("["), F.from_json(json_col, "array<string>")
        )
        return F.transform(
            elements, lambda element: _parse_json_permissive(element, element_schema)
        )
    if schema.startswith("struct<"):
        return F.when(json_col.startswith("{"), F.from_json(json_col, schema))
    return json_col


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse `payload` into event columns and add `is_json`, true if it is one complete JSON object.

    Missing or invalid fields are null. Lines that match the schema are parsed once. The rest are
    reparsed field by field, so that one malformed field does not null out the others.
    """
    parsed_line = F.col("line")
    raw_fields = F.col("texts")
    parsed = with_parsed_json(lines, F.col("payload"), _LINE_SCHEMA, "line")
    reparsed = with_parsed_json(
        parsed,
        F.when(parsed_line.isNull(), F.col("payload")),
        _STRING_LINE_SCHEMA,
        "texts",
    )
    fallback = F.struct(
        *(
            _parse_json_permissive(raw_fields[name], schema).alias(name)
            for name, schema in _FIELD_TYPES.items()
        )
    )
    decoded = reparsed.select(
        *lines.columns,
        (parsed_line.isNotNull() | raw_fields.isNotNull()).alias("is_json"),
        F.inline(F.array(F.when(raw_fields.isNull(), parsed_line).otherwise(fallback))),
    )
    return decoded.withColumns(
        {
            "event_timestamp": _parse_integer(F.col("event_timestamp")),
            "event_params": F.transform("event_params", _cast_param),
        }
    )


def get_shard_sources(registry: DataFrame) -> DataFrame:
    """Return the enabled registry entries with a non-null dataset and table prefix."""
    return get_enabled_entries(registry).dropna(subset=["dataset", "table_prefix"])


def suffix_after(prefix: Column) -> Column:
    """Return `shard_name` without the prefix, or null if it does not start with that prefix."""
    shard_name = F.col("shard_name")
    return F.when(
        shard_name.startswith(prefix), F.substr(shard_name, F.length(prefix) + 1)
    )


def with_table_suffix(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Add `table_suffix` using the first enabled entry with a matching prefix, or null if none matches."""
    ordered_prefixes = F.sort_array(
        F.collect_list(F.struct("ordinal", "table_prefix"))
    )["table_prefix"]
    prefixes = (
        get_shard_sources(registry)
        .groupBy("dataset")
        .agg(ordered_prefixes.alias("prefixes"))
    )
    suffix = F.get(F.array_compact(F.transform("prefixes", suffix_after)), 0)
    return lines.join(prefixes, "dataset", "left").select(
        *lines.columns, suffix.alias("table_suffix")
    )


def write_export_folders(lines: DataFrame, root: str) -> None:
    """Write raw lines to a new export directory, partitioned by dataset and shard."""
    # JSON treats tabs like line breaks: both are whitespace between tokens and invalid inside a string.
    single_line = F.regexp_replace("payload", "[\r\n]", "\t").alias("payload")
    partitioned = repartition_by_balanced_ranges(
        lines, *SHARD_FOLDERS, "line_id"
    ).select(*SHARD_FOLDERS, single_line)
    partitioned.write.partitionBy(*SHARD_FOLDERS).text(root)


def read_export_folders(
    spark: SparkSession, root: str, registry: DataFrame, dates: DateRange
) -> DataFrame:
    """Read events from enabled properties' daily shards in a date range, adding `table_prefix` and `table_suffix`.

    Only partitions matching a prefix and the date range are read. Lines that are not JSON objects
    are dropped. A shard appears once per distinct matching prefix. `exported_at` is the file's
    modification time.
    """
    raw_df = spark.read.schema(
        "payload string, dataset string, shard_name string"
    ).text(root)
    # Spark reads empty partition values back as null.
    lines = raw_df.withColumn(
        "exported_at", F.col("_metadata.file_modification_time")
    ).fillna("", list(SHARD_FOLDERS))
    sources = get_shard_sources(registry).select("dataset", "table_prefix").distinct()
    start_suffix, end_suffix = dates.suffixes
    source_rows = sources.take(MAX_LISTED_ENTRIES + 1)
    if len(source_rows) <= MAX_LISTED_ENTRIES:
        partition_filters = (
            (F.col("dataset") == dataset)
            & F.col("shard_name").between(prefix + start_suffix, prefix + end_suffix)
            for dataset, prefix in source_rows
        )
        lines = lines.filter(reduce(or_, partition_filters, F.lit(False)))
    matched_lines = (
        lines.join(sources, "dataset")
        .withColumn("table_suffix", suffix_after(F.col("table_prefix")))
        .filter(F.col("table_suffix").between(start_suffix, end_suffix))
    )
    return (
        decode_lines(matched_lines)
        .filter("is_json")
        .drop("payload", "shard_name", "is_json")
    )
