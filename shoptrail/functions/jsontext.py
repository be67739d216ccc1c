"""JSON parsing and serialization helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoptrail.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: ColumnOrName) -> Column:
    """Return whether the string is exactly one complete JSON object. Never returns null."""
    # Spark's parser stops after the first value, so wrap the input in both an array and an object.
    # Any trailing content makes at least one of the two checks fail.
    parsed_array = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT_JSON_OPTIONS
    )
    parsed_object = F.from_json(
        F.concat(F.lit('{"v":'), text, F.lit(',"end":1}')),
        "end int",
        _STRICT_JSON_OPTIONS,
    )
    starts_with_brace = F.regexp_like(text, F.lit(r"\A\s*\{"))
    return F.coalesce(
        starts_with_brace & (F.size(parsed_array) == 1) & (parsed_object["end"] == 1),
        F.lit(False),
    )


def get_json_field(text: ColumnOrName, key: str) -> Column:
    """Extract a top-level JSON field as a string, or null if it is missing or null. The key must match exactly."""
    return F.from_json(
        text, StructType([StructField(key, StringType())]), _STRICT_JSON_OPTIONS
    )[key]


def pairs_to_json(entries: ColumnOrName, key_field: str, value_field: str) -> Column:
    """Serialize an array of structs as a JSON array of single-key objects, such as ``[{"12":41},{"5":30}]``."""
    return F.to_json(
        F.transform(
            entries, lambda entry: F.create_map(entry[key_field], entry[value_field])
        )
    )
