"""Schemas for all job inputs and outputs.

All timestamps are timezone-naive, so results do not depend on the session time zone.
"""

from collections.abc import Mapping

Fields = Mapping[str, str]


def to_ddl(fields: Fields) -> str:
    """Convert a field mapping to a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


# Model input columns, in feature vector order.
BOROUGH_INPUTS = ("puborough", "doborough")
NUMERIC_INPUTS = (
    "passenger_count",
    "trip_distance",
    "change_borough",
    "day_of_week",
    "pickup_time",
    "month",
    "is_holiday",
)
MODEL_INPUTS = BOROUGH_INPUTS + NUMERIC_INPUTS

ZONE_IDS = ("pulocationid", "dolocationid")
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Raw taxi meter record, in trip CSV column order.
TRIP_RECORD = {
    "vendorid": "int",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecodeid": "int",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
}
# Raw fields used to build features; the others are not available at request time.
RIDE_FIELDS = (PICKUP, DROPOFF, "passenger_count", "trip_distance", *ZONE_IDS)

TRIPS = {"trip_id": "bigint", **TRIP_RECORD, "source_file": "string"}
TRIP_LINES = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line": "string",
}
BAD_LINES = {"file_name": "string", "status": "string", "line": "string"}

ZONES = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}
ZONE_LINES = {"line_no": "bigint", "line": "string"}

FEATURES = {
    "passenger_count": "int",
    "trip_distance": "double",
    "duration": "double",
    "puborough": "string",
    "doborough": "string",
    "change_borough": "int",
    "day_of_week": "int",
    "pickup_time": "int",
    "month": "int",
    "is_holiday": "int",
}
FILE_FEATURES = {
    "trip_id": "bigint",
    **FEATURES,
    "pickup_date": "date",
    "source_file": "string",
}
STREAMED_FEATURES = {"file_name": "string", **FEATURES}

# Model inputs supplied by the rider, in request form order.
REQUEST_INPUTS = {
    "passenger_count": "int",
    "trip_distance": "double",
    "puborough": "string",
    "doborough": "string",
    "change_borough": "int",
    "day_of_week": "int",
    "month": "int",
    "pickup_time": "int",
    "is_holiday": "int",
}
REQUESTS = {"request_id": "bigint", **REQUEST_INPUTS, "timestamp": "timestamp_ntz"}
RESULTS = {**REQUESTS, "prediction": "double", "model_id": "bigint"}
UNSCORED_REQUESTS = {**REQUESTS, "status": "string"}
REQUEST_ARRIVALS = {"request_id": "bigint", "stored_at": "timestamp_ntz"}

FORM_POSTS = {
    "post_id": "bigint",
    "endpoint": "string",
    "received_at": "timestamp_ntz",
    **dict.fromkeys(REQUEST_INPUTS, "string"),
}

MESSAGES = {
    "message_id": "bigint",
    "topic": "string",
    "value": "binary",
    "timestamp": "timestamp_ntz",
}
DECODED_MESSAGES = {
    "message_id": "bigint",
    "timestamp": "timestamp_ntz",
    **REQUEST_INPUTS,
}
STREAM_RESULTS = {**DECODED_MESSAGES, "prediction": "double", "model_id": "bigint"}
UNSCORED_MESSAGES = {
    "message_id": "bigint",
    "timestamp": "timestamp_ntz",
    "status": "string",
    "value": "binary",
}

HOURLY_HEALTH = {
    "hour_start": "timestamp_ntz",
    "messages": "bigint",
    "scored": "bigint",
    "unscorable": "bigint",
    "mean_prediction": "double",
    "max_prediction": "double",
}
WEEKLY_ERRORS = {
    "window_start": "date",
    "trips": "bigint",
    "mae": "double",
    "rmse": "double",
}

SAVED_MODELS = {
    "model_id": "bigint",
    "trained_at": "timestamp_ntz",
    "pu_labels": "array<string>",
    "do_labels": "array<string>",
    "input_order": "array<string>",
}

# Regression tree node. A row goes to the left child if its borough index is in left_labels
# (categorical split) or its value is <= threshold (numeric split). Leaves have a null input_no.
NODE = {
    "node_no": "int",
    "input_no": "int",
    "threshold": "double",
    "left_labels": "array<int>",
    "left_no": "int",
    "right_no": "int",
    "mean_duration": "double",
    "row_count": "bigint",
    "gain": "double",
}
MODEL_NODES = {"tree_id": "bigint", "position": "int", "depth": "int", **NODE}
MODEL_TREES = {
    "tree_id": "bigint",
    "model_id": "bigint",
    "nodes": f"array<struct<{to_ddl(NODE)}>>",
}

# Forest exported by an external system: one row for the model, and one per node.
IMPORTED_MODEL = {
    name: dtype for name, dtype in SAVED_MODELS.items() if name != "trained_at"
}
IMPORTED_SPLIT = {
    "input_no": "int",
    "threshold": "double",
    "left_labels": "array<int>",
    "left_no": "bigint",
    "right_no": "bigint",
}
IMPORTED_NODES = {
    "tree_no": "int",
    "node_no": "bigint",
    "mean_duration": "double",
    "split": f"struct<{to_ddl(IMPORTED_SPLIT)}>",
}
