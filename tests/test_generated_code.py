"""Check that generated code on hot paths stays within the JVM's JIT method size limit.

Larger methods still produce correct results, but run several times slower.
"""

import re

import pytest
from pyspark.sql import DataFrame

from ridecast.models.grid import Grid
from ridecast.models.training import DEFAULT_SETTINGS, bootstrap_cells
from ridecast.operators.binning import fit_encoding
from ridecast.operators.forms import cast_form_fields
from ridecast.operators.messages import decode_inputs
from ridecast.plans.inputs import complete_rows, load_served_model
from ridecast.schemas import TRIP_RECORD
from ridecast.session import session_settings
from ridecast.sources.tables import read_table
from ridecast.sources.trip_files import select_records_and_bad_lines
from ridecast.sources.workspace import materialize

JIT_METHOD_LIMIT_BYTES = 8000


def parsed_lines(spark, data_dir: str) -> DataFrame:
    return select_records_and_bad_lines(
        read_table(spark, data_dir, "trip_lines"), TRIP_RECORD
    )


def converted_posts(spark, data_dir: str) -> DataFrame:
    return cast_form_fields(read_table(spark, data_dir, "form_posts"))


def judged_messages(spark, data_dir: str) -> DataFrame:
    messages_df = read_table(spark, data_dir, "request_messages")
    return load_served_model(spark, data_dir).unscorable(decode_inputs(messages_df))


def training_cells(spark, data_dir: str) -> DataFrame:
    training_df = materialize(complete_rows(spark, data_dir))
    labels, split_points, _ = fit_encoding(training_df, DEFAULT_SETTINGS.max_bins)
    return bootstrap_cells(training_df, labels, Grid(split_points), DEFAULT_SETTINGS)


@pytest.mark.parametrize(
    "step",
    [parsed_lines, complete_rows, converted_posts, judged_messages, training_cells],
)
def test_generated_methods_stay_within_jit_limit(spark, sample_dir, capsys, step):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        step(spark, sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= JIT_METHOD_LIMIT_BYTES
