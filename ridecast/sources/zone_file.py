"""Read and validate the manually maintained zone lookup CSV file."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.functions.text import (
    QUOTED_FIELD,
    matches_fully,
    parse_as_type,
    unquote_field,
)
from ridecast.schemas import ZONES

GOOD = "good"
BAD_LINE = "bad_line"
CONFLICTING_ID = "conflicting_id"

_FIELD = rf'({QUOTED_FIELD}|(?!")[^,]*+)'
_LINE_PATTERN = rf"\A{','.join([_FIELD] * len(ZONES))}\z"
_HEADER_PATTERN = r'(?i)"?LocationID"?,.*'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup file, or a folder of its part files, into a ``line`` column."""
    return spark.read.text(path).toDF("line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each distinct line into its fields and a ``status``, skipping headers and empty lines.

    A valid line has four fields, the first an integer. If the lines for an ID conflict, all of
    them are rejected, since there is no way to tell which is correct.
    """
    line = F.col("line")
    records = lines.filter(
        (line != "") & ~matches_fully(line, _HEADER_PATTERN)
    ).distinct()
    raw_fields = {
        name: F.regexp_extract(line, _LINE_PATTERN, i)
        for i, name in enumerate(ZONES, 1)
    }
    parsed_df = (
        records.withColumns(raw_fields)
        .withColumns({name: unquote_field(F.col(name)) for name in ZONES})
        .withColumn(
            "locationid", parse_as_type(F.col("locationid"), ZONES["locationid"])
        )
    )
    id_window = Window.partitionBy("locationid")
    zone = F.struct(*ZONES)
    status = (
        F.when(F.isnull("locationid"), BAD_LINE)
        .when(
            F.min(zone).over(id_window) != F.max(zone).over(id_window), CONFLICTING_ID
        )
        .otherwise(GOOD)
    )
    return parsed_df.withColumn("status", status)


def select_valid_zones(parsed_df: DataFrame) -> DataFrame:
    """Return the valid zones, one row per ID, so that lookup joins cannot duplicate trips."""
    return parsed_df.filter(F.col("status") == GOOD).select(*ZONES).distinct()


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed and conflicting lines."""
    return parsed_df.filter(F.col("status") != GOOD).select(
        "locationid", "status", "line"
    )
