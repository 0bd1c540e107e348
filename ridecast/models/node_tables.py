"""Import a forest that another system exported as a node table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.models.forest import Forest
from ridecast.models.trees import with_positions
from ridecast.schemas import MODEL_INPUTS, MODEL_NODES


def read_exported_forest(model_df: DataFrame, nodes: DataFrame) -> Forest:
    """Build a forest from ``IMPORTED_MODEL`` and ``IMPORTED_NODES`` without pruning or rounding.

    Nodes with missing children become leaves, and nodes unreachable from a root are dropped. The
    nodes are never collected, so a tree may exceed the memory of a single machine.
    """
    model_rows = model_df.take(2)
    if len(model_rows) != 1 or sorted(model_rows[0].input_order) != sorted(
        MODEL_INPUTS
    ):
        raise LookupError("exactly one model over the nine inputs is needed")
    (metadata,) = model_rows

    flat_df = nodes.selectExpr(
        "bigint(tree_no) AS tree_id", "node_no", "mean_duration", "split.*"
    )
    is_split = F.col("input_no").isNotNull()
    renumbered = with_positions(flat_df).withColumns(
        {
            "node_no": F.col("position"),
            "left_no": F.when(is_split, 2 * F.col("position") + 1),
            "right_no": F.when(is_split, 2 * F.col("position") + 2),
            "row_count": F.lit(None).cast("bigint"),
            "gain": F.lit(None).cast("double"),
        }
    )
    labels = {"puborough": metadata.pu_labels, "doborough": metadata.do_labels}
    return Forest(labels, metadata.input_order, renumbered.select(*MODEL_NODES))
