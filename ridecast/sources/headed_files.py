"""Parse trip CSV files with varying schemas, locating the six ride fields by each file's header.

Columns may appear in any order or case and may be quoted. Extra columns are ignored. Multiline
records are not supported.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.functions.text import QUOTED_FIELD, parse_as_type, unquote_field
from ridecast.operators.joins import lookup_join
from ridecast.schemas import RIDE_FIELDS, TRIP_RECORD
from ridecast.sources import trip_files
from ridecast.sources.trip_files import BAD_VALUE, GOOD

MAX_LINES_PER_PART = 1_000_000


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each ``line`` with its ``file_name``, source ``path`` and ``block`` offset.

    A file may be split into parts (see ``trip_files.read_lines``), each starting with the header.
    """
    return trip_files.read_lines(spark, input_dir).withColumns(
        {
            "path": F.col("_metadata.file_path"),
            "block": F.col("_metadata.file_block_start"),
        }
    )


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Extract the ``header`` of each ``path`` and locate the ride fields in it.

    ``places`` holds their column indexes, and ``unclear`` lists any missing or duplicated fields.
    """
    # A task reads its block in order, so the header has the lowest ID in a file's first block.
    numbered_df = lines_df.filter("block = 0").withColumn(
        "order", F.monotonically_increasing_id()
    )
    headers_df = numbered_df.groupBy("path", "file_name").agg(
        F.min_by("line", "order").alias("header")
    )
    names = F.col("names")
    required_fields = F.lit(list(RIDE_FIELDS))

    def is_missing_or_duplicated(name: Column) -> Column:
        return F.size(F.array_remove(names, name)) != F.size(names) - 1

    def normalize_name(field: Column) -> Column:
        return F.coalesce(F.lower(unquote_field(field)), F.lit(""))

    return headers_df.withColumn(
        "names", F.transform(_fields(F.col("header")), normalize_name)
    ).select(
        *headers_df.columns,
        F.transform(
            required_fields, lambda name: F.array_position(names, name) - 1
        ).alias("places"),
        F.filter(required_fields, is_missing_or_duplicated).alias("unclear"),
    )


def unusable_files(headers_df: DataFrame) -> DataFrame:
    """Return the files whose header omits or duplicates a ride field, with the ``reason``."""
    reason = F.concat(F.lit("not named exactly once: "), F.array_join("unclear", ", "))
    invalid_headers_df = headers_df.filter("size(unclear) > 0")
    return invalid_headers_df.select(
        "file_name", reason.alias("reason"), "header"
    ).distinct()


def parse_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse typed ride fields from files with valid headers, keeping the ``line`` of bad records.

    Empty lines and repeated headers are skipped. Empty or missing fields become null. A record is
    flagged ``BAD_VALUE`` if a non-empty ride field cannot be parsed as its type.
    """
    valid_headers_df = headers_df.filter("size(unclear) = 0").select(
        "path", "header", "places"
    )
    line = F.col("line")
    records_df = lookup_join(lines_df, valid_headers_df, "path", spread_by="block")
    records_df = records_df.filter((line != "") & (line != F.col("header")))
    raw_cols = {
        f"{name}_text": unquote_field(
            F.get("fields", F.col("places")[index].cast("int"))
        )
        for index, name in enumerate(RIDE_FIELDS)
    }
    typed_cols = {
        name: parse_as_type(F.col(f"{name}_text"), TRIP_RECORD[name])
        for name in RIDE_FIELDS
    }
    parsed_df = (
        records_df.withColumn("fields", _fields(line))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
    )
    has_parse_error = reduce(
        operator.or_,
        (F.isnotnull(f"{name}_text") & F.isnull(name) for name in RIDE_FIELDS),
    )
    return parsed_df.select(
        "file_name",
        *RIDE_FIELDS,
        F.when(has_parse_error, line).alias("line"),
        F.when(has_parse_error, BAD_VALUE).otherwise(GOOD).alias("status"),
    )


def unpack_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Rebuild files from archived lines, split into parts that each start with the header."""
    part = F.floor(F.col("line_no") / MAX_LINES_PER_PART).alias("part")
    part_lines_df = lines_df.select("file_name", part, "line_no", "line")
    first_line = F.min(F.struct("line_no", "line"))
    first_lines_df = part_lines_df.groupBy("file_name", "part").agg(
        first_line.alias("own")
    )
    header = F.min("own").over(Window.partitionBy("file_name"))
    missing_headers_df = first_lines_df.withColumn("header", header).filter(
        "header != own"
    )
    combined_df = part_lines_df.union(
        missing_headers_df.select("file_name", "part", "header.*")
    )
    sorted_df = combined_df.repartition("file_name", "part").sortWithinPartitions(
        *combined_df.columns
    )
    sorted_df.drop("line_no").write.partitionBy("file_name", "part").text(output_dir)


def _fields(line: Column) -> Column:
    """Split a CSV line into raw fields. Quotes that do not enclose a whole field are literal."""
    terminated_line = F.concat(line, F.lit(","))
    quote_aware_split = F.regexp_extract_all(
        terminated_line, F.lit(f"({QUOTED_FIELD}|[^,]*+),")
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))
