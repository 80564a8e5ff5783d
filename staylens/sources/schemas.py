"""Explicit schemas for the input tables. Schema inference is never used."""

EVENT_SCHEMA = """
    dataset string,
    table_suffix string,
    event_date string,
    event_timestamp bigint,
    event_name string,
    user_pseudo_id string,
    user_id string,
    event_params array<struct<
        key: string,
        value: struct<string_value: string, int_value: bigint, double_value: double>
    >>,
    traffic_source struct<source: string, medium: string>,
    geo struct<city: string>,
    device struct<category: string>,
    exported_at timestamp
"""

REGISTRY_SCHEMA = """
    ordinal bigint,
    dataset_name string,
    dataset string,
    table_prefix string,
    dataset_description string,
    enabled boolean
"""

EXPORT_LINE_SCHEMA = "line_id bigint, dataset string, shard_name string, payload string"

REGISTRY_CONFIG_SCHEMA = "config_id bigint, datasets_json string, single_dataset string, single_prefix string"

RUN_REQUEST_SCHEMA = (
    "request_id bigint, run_command string, as_of date, months_back int"
)
