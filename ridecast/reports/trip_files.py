"""Data quality checks for incoming trip CSV files, given as ``file_name, line`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.functions.text import PATTERNS, matches_fully, parse_as_type
from ridecast.schemas import PICKUP, TRIP_RECORD
from ridecast.sources.trip_files import GOOD, HEADER_PREFIX, STATUSES, parse_lines

# Bit flags for the types a field can be parsed as, most specific first.
_INT, _BIGINT, _DOUBLE, _TIMESTAMP = 1, 2, 4, 8
_TYPE_BITS = {
    "int": _INT,
    "bigint": _BIGINT,
    "double": _DOUBLE,
    "timestamp": _TIMESTAMP,
}


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    One malformed value widens a column to string, which is why the jobs use explicit schemas.
    """
    raw_values = F.split("line", ",")
    fields = lines.filter(~F.col("line").startswith(HEADER_PREFIX)).select(
        "file_name",
        F.posexplode(F.when(F.size(raw_values) == len(TRIP_RECORD), raw_values)).alias(
            "position", "text"
        ),
    )
    text = F.col("text")
    integer_mask = (
        F.when(text.try_cast("int").isNotNull(), _INT | _BIGINT | _DOUBLE)
        .when(text.try_cast("bigint").isNotNull(), _BIGINT | _DOUBLE)
        .otherwise(_DOUBLE)
    )
    type_mask = (
        F.when(matches_fully(text, PATTERNS["int"]), integer_mask)
        .when(matches_fully(text, PATTERNS["double"]), _DOUBLE)
        .when(parse_as_type(text, "timestamp_ntz").isNotNull(), _TIMESTAMP)
        .when(text != "", 0)
    )
    column_stats = (
        fields.select("file_name", "position", type_mask.alias("fits"))
        .groupBy("file_name", "position")
        .agg(
            F.bit_and("fits").alias("all_fit"),
            F.count_if(F.isnull("fits")).alias("empty_fields"),
        )
    )
    compatible_types = (
        F.when(F.expr(f"all_fit & {bit} > 0"), dtype)
        for dtype, bit in _TYPE_BITS.items()
    )
    return column_stats.select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        F.lit(list(TRIP_RECORD))[F.col("position")].alias("column_name"),
        F.coalesce(*compatible_types, F.lit("string")).alias("inferred_type"),
        "empty_fields",
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by status, duplicate records, and trips outside the file's month."""
    line_counts = lines.groupBy("file_name", "line").agg(F.count("*").alias("copies"))
    copies = F.col("copies")
    is_valid = F.col("status") == GOOD
    by_month = (
        parse_lines(line_counts)
        .groupBy(
            "file_name",
            "status",
            (F.year(PICKUP) * 100 + F.month(PICKUP)).alias("month"),
        )
        .agg(F.sum(copies).alias("copies"), F.sum(copies - 1).alias("repeats"))
    )
    month_token = F.regexp_substr("file_name", F.lit("_[0-9]{4}_[0-9]{2}"))
    file_month = F.replace(month_token, F.lit("_")).cast("int")

    def sum_if(condition, value=copies):
        return F.sum(F.when(condition, value).otherwise(0))

    off_month_count = sum_if(is_valid & (F.col("month") != file_month))
    return by_month.groupBy("file_name").agg(
        F.sum(copies).alias("lines"),
        *(sum_if(F.col("status") == status).alias(status) for status in STATUSES),
        sum_if(is_valid, F.col("repeats")).alias("repeats"),
        F.when(file_month.isNotNull(), off_month_count).alias("off_month"),
    )
