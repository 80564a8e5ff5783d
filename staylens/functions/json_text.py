"""Strict parsing of JSON strings."""

import re
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def with_parsed_json(
    df: DataFrame, text: Column, schema: str, output_col: str
) -> DataFrame:
    """Parse `text` into `output_col`, which is null unless the text is exactly one JSON value matching `schema`.

    On its own, `from_json` ignores trailing content and accepts an object as a single-element array. The text is
    therefore wrapped in an array, followed by a sentinel containing a random nonce. The nonce appears in the second
    and final element only if the text is one complete value: input that closes the array early cannot guess it.

    Args:
        schema: A struct whose first field is a string, or an array of such structs.
    """
    is_array, field = re.match(r"(array<)?struct<(\w+): string", schema).groups()
    nonce = f"w{secrets.token_hex(12)}"
    sentinel = f'{{"{field}":"{nonce}"}}'
    envelope = F.concat(
        F.lit(f'{{"{nonce}":['),
        text,
        F.lit(f",[{sentinel}]]}}" if is_array else f",{sentinel}]}}"),
    )
    parsed = F.from_json(
        envelope, f"{nonce} array<{schema}>, broken string", _STRICT_JSON_OPTIONS
    )
    items = F.col(output_col)[nonce]
    last_item = F.get(F.get(items, 1), 0) if is_array else F.get(items, 1)
    is_valid = (
        F.col(output_col)["broken"].isNull()
        & (F.array_size(items) == 2)
        & (last_item[field] == nonce)
    )
    # Using a generator ensures the JSON is parsed only once, however many downstream filters reference it.
    parsed_df = df.withColumn(output_col, F.explode_outer(F.array(parsed)))
    return parsed_df.withColumn(output_col, F.when(is_valid, F.get(items, 0)))
