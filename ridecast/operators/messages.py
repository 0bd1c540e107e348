"""Encode and decode live requests as UTF-8 JSON objects holding the nine model inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.schemas import REQUEST_INPUTS, to_ddl

# Maps each input column to its case-sensitive JSON key.
JSON_KEYS = {name: name for name in REQUEST_INPUTS} | {
    "puborough": "PUBorough",
    "doborough": "DOBorough",
}

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"}
_TYPED_KEYS = {JSON_KEYS[name]: dtype for name, dtype in REQUEST_INPUTS.items()}
_UNTYPED_KEYS = {
    key: "variant" if dtype != "string" else dtype for key, dtype in _TYPED_KEYS.items()
}
_FAST_PATH_SCHEMA = to_ddl({**_TYPED_KEYS, "fault": "string"})
_STRICT_SCHEMA = f"array<struct<{to_ddl(_UNTYPED_KEYS)}>>"
_NON_FINITE = ("NaN", "Infinity", "-Infinity")


def encode_inputs() -> Column:
    """Serialize the nine input columns to a binary JSON payload, including null fields."""
    fields = F.struct(*(F.col(name).alias(key) for name, key in JSON_KEYS.items()))
    return F.to_json(fields, {"ignoreNullFields": "false"}).cast("binary")


def decode_inputs(messages_df: DataFrame) -> DataFrame:
    """Add the nine input columns parsed from each message's ``value``, keeping every message.

    Missing or mistyped fields are null. All nine are null unless the payload is one JSON object.

    A typed fast path handles nearly all messages, but it ignores trailing text, keeps the earlier
    value when a duplicate key has the wrong type, and accepts nonstandard spellings of infinity.
    Potentially affected messages fall back to a slower parse that checks each value's JSON type.
    """
    text = F.col("_text")
    fast_result = F.col("_quick")
    strict_result = F.col("_careful")
    before_closing_brace = F.substring_index(text, "}", 1)
    use_fast_path = (
        (F.octet_length(before_closing_brace) == F.octet_length(text) - 1)
        & fast_result.fault.isNull()
        & ~F.abs(fast_result.trip_distance).eqNullSafe(float("inf"))
    )
    parsed_df = (
        messages_df.withColumn(
            "_text", F.try_validate_utf8(F.col("value").cast("string"))
        )
        .withColumn("_quick", F.from_json(text, _FAST_PATH_SCHEMA, _JSON_OPTIONS))
        .withColumn("_careful", F.when(~use_fast_path, _parse_strict(text)))
    )
    fast_inputs = F.struct(
        *(fast_result[key].alias(name) for name, key in JSON_KEYS.items())
    )
    is_single_object = F.get(strict_result, 1).puborough == F.md5(text)
    inputs = F.when(use_fast_path, fast_inputs).when(
        is_single_object, F.get(strict_result, 0)
    )
    # The generator blocks predicate pushdown, which would repeat the parse for every field.
    return parsed_df.select(*messages_df.columns, F.inline(F.array(inputs)))


def _parse_strict(text: Column) -> Column:
    """Parse the text into an array of input structs: ``[inputs, sentinel]`` for a single object.

    Spark ignores text after an object, so the payload is wrapped in an array ending in a sentinel
    with its MD5 digest. Trailing text then causes a syntax error, adds an element, or hides the
    sentinel.
    """
    json_array = F.concat(
        F.lit("["), text, F.lit(',{"PUBorough":"'), F.md5(text), F.lit('"}]')
    )
    return F.transform(
        F.from_json(json_array, _STRICT_SCHEMA, _JSON_OPTIONS),
        lambda obj: F.struct(
            *(_cast_json_value(obj[key], name) for name, key in JSON_KEYS.items())
        ),
    )


def _cast_json_value(value: Column, name: str) -> Column:
    """Cast a JSON value to the named input's type, returning null on a JSON type mismatch."""
    dtype = REQUEST_INPUTS[name]
    if dtype == "string":
        return value.alias(name)
    json_type = F.schema_of_variant(value)
    type_matches = json_type == "BIGINT"
    if dtype == "double":
        type_matches = json_type.rlike("^(BIGINT|DECIMAL|DOUBLE)") | value.cast(
            "string"
        ).isin(*_NON_FINITE)
    return F.when(type_matches, value.try_cast(dtype)).alias(name)
