"""Read, validate and parse the monthly trip CSV files.

The files are read as text and validated against the declared schema here. Spark's CSV reader would
accept ``2018-03`` as a timestamp, and would miss a malformed field once its column is pruned.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions.text import PATTERNS, matches_fully
from ridecast.schemas import BAD_LINES, TRIP_RECORD
from ridecast.sources import folders
from ridecast.sources.tables import FILE_STREAM_OPTIONS

HEADER_PREFIX = "VendorID,"
SKIPPED = "skipped"
WRONG_WIDTH = "wrong_width"
BAD_VALUE = "bad_value"
GOOD = "good"
STATUSES = (SKIPPED, WRONG_WIDTH, BAD_VALUE, GOOD)

PARTS_PREFIX = "file_name="
_RECORD_PATTERN = ",".join(
    "[^,]*+" if dtype == "string" else f"(?:{PATTERNS[dtype]})?"
    for dtype in TRIP_RECORD.values()
)


def read_lines(
    spark: SparkSession, folder: str, *, streaming: bool = False
) -> DataFrame:
    """Read every file in a folder as rows of ``file_name`` and ``line``.

    The folder holds either plain files or one ``file_name=NAME`` partition per source file. A
    partition can have any number of part files, so that many tasks can write one large file.
    """
    reader = (
        spark.readStream.options(**FILE_STREAM_OPTIONS) if streaming else spark.read
    )
    if folders.list_child_names(spark, folder, PARTS_PREFIX):
        lines = reader.schema("value string, file_name string").text(
            folder, lineSep="\n"
        )
        file_name = F.coalesce("file_name", F.lit(""))
    else:
        lines = reader.text(folder)
        file_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
    return lines.select(file_name.alias("file_name"), F.col("value").alias("line"))


def unpack_lines(lines: DataFrame, folder: str) -> None:
    """Append archived lines to a folder as text, partitioned by source file name."""
    lines.select("file_name", "line").write.mode("append").partitionBy(
        "file_name"
    ).text(folder)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` and its 17 typed fields, which are only meaningful if it is valid.

    The status is ``SKIPPED`` for an empty line or a header, ``WRONG_WIDTH`` unless there are 17
    fields, and ``BAD_VALUE`` if a non-empty field cannot be parsed as its type. Quoting is not
    supported and whitespace is not trimmed.
    """
    line = F.col("line")
    split_df = lines.withColumn(
        "texts", F.when(matches_fully(line, _RECORD_PATTERN), F.split(line, ","))
    )
    typed_df = split_df.selectExpr(
        "*",
        *(
            f"try_cast(nullif(texts[{position}], '') AS {dtype}) AS {name}"
            for position, (name, dtype) in enumerate(TRIP_RECORD.items())
        ),
    )
    out_of_range = reduce(
        operator.or_,
        (
            F.expr(f"texts[{position}] != '' AND {name} IS NULL")
            for position, (name, dtype) in enumerate(TRIP_RECORD.items())
            if dtype not in ("double", "string")
        ),
    )
    status = (
        F.when(
            F.col("texts").isNotNull(), F.when(out_of_range, BAD_VALUE).otherwise(GOOD)
        )
        .when((line == "") | line.startswith(HEADER_PREFIX), SKIPPED)
        .when(F.regexp_count(line, F.lit(",")) != len(TRIP_RECORD) - 1, WRONG_WIDTH)
        .otherwise(BAD_VALUE)
    )
    # The explode blocks predicate pushdown. A filter on a plain column would be pushed below the
    # parse, where it would repeat the regex match and the split for every field it references.
    return typed_df.withColumn("status", F.explode(F.array(status))).drop("texts")


def select_records_and_bad_lines(lines: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse lines, keeping ``fields`` for valid records and the raw text for malformed ones."""
    status = F.col("status")
    raw_line = F.when(status != GOOD, F.col("line")).alias("line")
    return (
        parse_lines(lines)
        .filter(status != SKIPPED)
        .select("file_name", *fields, raw_line, status)
    )


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return parsed_df.filter(F.col("status") == GOOD).drop("status", "line")


def select_bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their file name, error status and raw text."""
    return parsed_df.filter(F.col("status").isin(WRONG_WIDTH, BAD_VALUE)).select(
        *BAD_LINES
    )
