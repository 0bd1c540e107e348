"""Reports on forest structure, feature importance and model store contents."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.models.forest import Forest
from ridecast.models.store import ModelStore


def list_nodes(forest: Forest) -> DataFrame:
    """List every node, with input and borough indexes resolved to names."""
    input_no = F.col("input_no")
    labels_by_input = F.array(
        *(
            F.lit(list(forest.labels.get(name, []))).cast("array<string>")
            for name in forest.input_order
        )
    )
    return forest.nodes.select(
        F.col("tree_id").cast("int").alias("tree_no"),
        "node_no",
        "depth",
        F.get(F.lit(list(forest.input_order)), input_no).alias("input_name"),
        "threshold",
        F.transform(
            "left_labels", lambda index: labels_by_input[input_no][index]
        ).alias("left_labels"),
        "left_no",
        "right_no",
        "row_count",
        "mean_duration",
    )


def input_importance(forest: Forest) -> DataFrame:
    """Compute each input's split count, share of variance reduction and mean split depth.

    Trees with at least one split are weighted equally. Unused inputs are also included.
    """
    by_tree = (
        forest.nodes.filter("input_no IS NOT NULL")
        .groupBy("tree_id", "input_no")
        .agg(
            F.count("*").alias("splits"),
            F.sum("depth").alias("depths"),
            F.expr("sum(gain * row_count) AS removed"),
        )
    )
    weight = F.col("removed") / F.sum("removed").over(Window.partitionBy("tree_id"))
    by_input = (
        by_tree.withColumn("weight", weight)
        .groupBy("input_no")
        .agg(*(F.sum(name).alias(name) for name in ("splits", "depths", "weight")))
    )
    tree_count = forest.nodes.agg(
        F.expr("count_if(node_no = 0 AND input_no IS NOT NULL) AS trees")
    )
    inputs = tree_count.select(
        "trees",
        F.posexplode(F.lit(list(forest.input_order))).alias("input_no", "input_name"),
    )
    return inputs.join(by_input, "input_no", "left").select(
        F.lit(forest.model_id).cast("bigint").alias("model_id"),
        "input_name",
        F.expr("coalesce(splits, 0) AS splits"),
        F.expr("coalesce(try_divide(weight, trees), 0) AS importance"),
        F.expr("depths / splits AS mean_depth"),
    )


def summarise_model_store(store: ModelStore, requests: DataFrame) -> DataFrame:
    """Report each loadable model's serving status, node count, scored count and mean prediction."""
    forests = {forest.model_id: forest for forest in store.load_all()}
    served_id = store.model_ids()[-1]

    def summarise_model(forest: Forest) -> DataFrame:
        prediction_stats = forest.score(requests).agg(
            F.count("*").alias("scored"), F.avg("prediction").alias("mean_prediction")
        )
        return prediction_stats.select(
            F.lit(forest.model_id).cast("bigint").alias("model_id"),
            F.lit(forest.model_id == served_id).alias("served"),
            forest.nodes.agg(F.count("*")).scalar().alias("nodes"),
            "*",
        )

    return reduce(DataFrame.union, map(summarise_model, forests.values()))
