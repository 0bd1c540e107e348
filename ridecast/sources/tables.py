"""Read named Parquet tables from a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from ridecast import schemas
from ridecast.sources import folders

TABLES = {
    "trips": schemas.TRIPS,
    "trip_lines": schemas.TRIP_LINES,
    "zones": schemas.ZONES,
    "zone_lines": schemas.ZONE_LINES,
    "ride_requests": schemas.REQUESTS,
    "request_arrivals": schemas.REQUEST_ARRIVALS,
    "request_messages": schemas.MESSAGES,
    "form_posts": schemas.FORM_POSTS,
    "saved_models": schemas.SAVED_MODELS,
    "model_trees": schemas.MODEL_TREES,
    "imported_model": schemas.IMPORTED_MODEL,
    "imported_nodes": schemas.IMPORTED_NODES,
}

# Cap the micro-batch size when processing a backlog. Raise maxFileAge because by default Spark
# ignores files more than a week older than the newest, which can drop copied or late files.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30), "maxFileAge": "36500d"}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, fields: schemas.Fields) -> DataFrame:
    """Read Parquet with the given schema. Unknown columns are ignored and missing ones are null."""
    return spark.read.schema(schemas.to_ddl(fields)).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return read_parquet(spark, table_path(data_dir, table_name), TABLES[table_name])


def stream_table(spark: SparkSession, path: str, fields: schemas.Fields) -> DataFrame:
    """Stream Parquet files from ``path`` recursively. The stream can start before any exist."""
    if not folders.exists(spark, path):
        folders.make_folder(spark, path)
    reader = spark.readStream.schema(schemas.to_ddl(fields)).options(
        **FILE_STREAM_OPTIONS
    )
    return reader.parquet(path, recursiveFileLookup=True)
