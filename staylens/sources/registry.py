"""Parse raw registry settings into ordered property entries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.json_text import with_parsed_json

log = logging.getLogger(__name__)

# Default entry values for deployments that configure a single dataset instead of a list.
DEFAULT_NAME = "Default"
DEFAULT_PREFIX = "events_"
DEFAULT_DESCRIPTION = "Default dataset"

_TEXT_FIELDS_SCHEMA = (
    "struct<name: string, dataset: string, tablePrefix: string, description: string>"
)


def _parse_configs(configs: DataFrame) -> DataFrame:
    """Add `entries` (one JSON string per entry) for valid configs and an error `reason` for invalid ones."""
    datasets_json = F.col("datasets_json")
    has_list = datasets_json != ""
    is_object_array = F.coalesce(F.forall("objects", F.isnotnull), F.lit(False))
    reason = (
        F.when(
            has_list & ~is_object_array, "datasets_json is not a JSON array of objects"
        )
        .when(
            has_list & (F.array_size("objects") == 0), "datasets_json is an empty list"
        )
        .when(has_list | (F.col("single_dataset") != ""), None)
        .otherwise("neither a list nor a single dataset is set")
    )
    default_entry = F.struct(
        F.lit(DEFAULT_NAME).alias("name"),
        F.col("single_dataset").alias("dataset"),
        F.coalesce(F.nullif("single_prefix", F.lit("")), F.lit(DEFAULT_PREFIX)).alias(
            "tablePrefix"
        ),
        F.lit(DEFAULT_DESCRIPTION).alias("description"),
        F.lit(True).alias("enabled"),
    )
    entries = F.when(has_list, F.from_json(datasets_json, "array<string>")).otherwise(
        F.array(F.to_json(default_entry))
    )
    return (
        with_parsed_json(
            configs, datasets_json, f"array<{_TEXT_FIELDS_SCHEMA}>", "objects"
        )
        .withColumn("reason", reason)
        .withColumn("entries", F.when(F.col("reason").isNull(), entries))
    )


def parse_registry_entries(configs: DataFrame) -> DataFrame:
    """Parse each configuration into registry entries, with a zero-based `ordinal` in list order.

    A list takes precedence over a single dataset even if it is empty or malformed, so that a typo
    does not silently reduce a portfolio to one site. Only JSON `true` enables an entry.
    """
    entries = _parse_configs(configs).select(
        "config_id", F.posexplode("entries").alias("ordinal", "text")
    )
    parsed = entries.withColumns(
        {
            "entry": F.from_json("text", _TEXT_FIELDS_SCHEMA),
            "flag": F.from_json("text", "enabled boolean"),
        }
    )
    return parsed.selectExpr(
        "config_id",
        "CAST(ordinal AS bigint) AS ordinal",
        "entry.name AS dataset_name",
        "entry.dataset",
        "entry.tablePrefix AS table_prefix",
        "entry.description AS dataset_description",
        "coalesce(flag.enabled, false) AS enabled",
    )


def find_invalid_configs(configs: DataFrame) -> DataFrame:
    """Return the ID and error `reason` of each configuration that is malformed or specifies no dataset."""
    has_no_dataset = F.expr(
        "forall(objects, entry -> coalesce(entry.dataset, '') = '')"
    )
    reason = F.coalesce(
        "reason", F.when(has_no_dataset, "no entry of datasets_json names a dataset")
    )
    return (
        _parse_configs(configs)
        .select("config_id", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def load_registries(configs: DataFrame) -> DataFrame:
    """Log a warning for each invalid configuration, then return the result of `parse_registry_entries`."""
    for invalid_config in find_invalid_configs(configs).toLocalIterator():
        log.warning(
            "configuration %d is unusable: %s",
            invalid_config.config_id,
            invalid_config.reason,
        )
    return parse_registry_entries(configs)


def load_registry(
    spark: SparkSession,
    json_text: str | None = None,
    json_path: str | None = None,
    dataset: str | None = None,
    table_prefix: str | None = None,
) -> DataFrame:
    """Load a deployment's registry from a JSON string, a JSON file or a single dataset, in order of precedence.

    Raises:
        ValueError: If the settings are malformed or specify no dataset.
    """
    if json_path and not json_text:
        content = spark.read.text(json_path, wholetext=True).first()
        if content is None:
            raise ValueError(f"unusable registry settings: {json_path} is empty")
        json_text = content.value
    settings = {
        "datasets_json": json_text,
        "single_dataset": dataset,
        "single_prefix": table_prefix,
    }
    config = spark.sql("SELECT 0L AS config_id").withColumns(
        {name: F.lit(value).cast("string") for name, value in settings.items()}
    )
    invalid_config = find_invalid_configs(config).first()
    if invalid_config:
        raise ValueError(f"unusable registry settings: {invalid_config.reason}")
    # Materialize the registry to avoid reparsing the settings while each report is planned. Reports
    # are planned concurrently, and Spark's JSON expressions are not thread-safe.
    return spark.createDataFrame(
        parse_registry_entries(config).drop("config_id").toArrow()
    )
