"""Approximate aggregations using mergeable sketches, where exact results would require shuffling every id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    spark_partition_id,
)

from shelfrank.functions.months import is_valid_timestamp, to_year_month
from shelfrank.operators.history import has_user_and_product

# 2^13 registers: at most 8 KB per sketch and a standard error of 1.2%. Estimates are nearly exact at low cardinality.
_HLL_BITS = 13
# A frequent-items sketch tracking this many ids has an error below 0.05% of its row count.
_TRACKED_IDS = 4096
# Sketches are merged in two stages so that no single task has to read one from every upstream task.
_MERGE_GROUPS = 256


def reach_sketches(ratings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the ``raters`` of each product and month."""
    valid_ratings = ratings.filter(
        has_user_and_product() & is_valid_timestamp("rated_at")
    )
    grouped = valid_ratings.groupBy(
        "product_id", to_year_month("rated_at").cast("string").alias("yearmonth")
    )
    return grouped.agg(hll_sketch_agg("user_id", _HLL_BITS).alias("raters"))


def merge_reach_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches into one per product and month."""
    return sketches.groupBy("product_id", "yearmonth").agg(
        hll_union_agg("raters").alias("raters")
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct raters per product and month, plus an all-time total per product labeled ``all``."""
    monthly = sketches.withColumnRenamed("yearmonth", "period_label")
    overall = sketches.groupBy("product_id").agg(
        hll_union_agg("raters").alias("raters")
    )
    periods = monthly.unionByName(overall.withColumn("period_label", lit("all")))
    return periods.select(
        "product_id",
        "period_label",
        hll_sketch_estimate("raters").alias("approx_users"),
    )


def find_heavy_hitters(ratings: DataFrame, share: float = 0.005) -> DataFrame:
    """Find users and products with at least ``share`` of all rows. False positives have at least half that share."""
    if not 0.002 <= share <= 1:
        raise ValueError(f"the sketch cannot tell shares below 0.2% apart: {share}")
    threshold = 0.75 * share
    ids = ratings.selectExpr(
        "stack(2, 'user', user_id, 'product', product_id) AS (kind, owner_id)"
    )
    partial_sketches = ids.groupBy(
        "kind", (spark_partition_id() % _MERGE_GROUPS).alias("group")
    ).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(owner_id, {_TRACKED_IDS})").alias("sketch"),
    )
    sketches = partial_sketches.groupBy("kind").agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {_TRACKED_IDS})").alias("sketch"),
    )
    counts = sketches.selectExpr(
        "rows", "kind", f"inline(approx_top_k_estimate(sketch, {int(2 / threshold)}))"
    )
    heavy_hitters = counts.filter(
        isnotnull("item") & (col("count") >= threshold * col("rows"))
    )
    return heavy_hitters.select(
        "kind", col("item").alias("owner_id"), col("count").alias("approx_ratings")
    )
