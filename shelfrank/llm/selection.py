"""Select rows up to a budget without sorting, using histograms over a 60-bit position refined at the boundary."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from shelfrank.plans.joins import broadcast_if_small
from shelfrank.plans.workspace import materialize, materialize_with_metrics

POSITION_BITS = 60
# Each pass splits the range into 4,096 buckets, so three passes isolate one row among billions.
_BITS_PER_PASS = 12


def random_position(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a uniform position that is deterministic across reruns and retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 64 - POSITION_BITS)


def find_thresholds(df: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each budget, find the position below which its group's total row weight is closest to the budget.

    ``df`` has ``group``, ``position`` and ``weight``, and should be materialized because it is read twice.
    ``budgets`` has ``group``, ``tier`` and ``budget``. All columns must be non-null. Returns ``budgets`` with a
    ``threshold`` column. Within a group, a larger budget never gets a lower threshold, so the selections are nested.
    Rows with the same position are included or excluded together, and the ``miss`` column holds the resulting
    absolute error from the budget. It is null if the budget covers the whole group.
    """
    candidates = df.filter(col("weight") > 0)
    searches = budgets.select(
        "group",
        "tier",
        lit(0).cast("long").alias("prefix"),
        col("budget").alias("left"),
    )
    resolved = []
    for shift in range(POSITION_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        candidates = candidates.withColumn("bucket", shiftright("position", shift))
        boundaries, metrics = materialize_with_metrics(
            _find_boundary_buckets(candidates, searches), open=count_if("divisible")
        )
        include_boundary = (2 * col("left") >= col("weight")).cast("long")
        threshold = (col("first") + include_boundary).alias("threshold")
        abs_error = least("left", col("weight") - col("left")).alias("miss")
        resolved.append(
            boundaries.filter(~col("divisible")).select(
                "group", "tier", threshold, abs_error
            )
        )
        if not metrics["open"]:
            break
        unresolved = boundaries.filter("divisible")
        buckets = broadcast_if_small(
            unresolved.select("group", "bucket"), metrics["open"]
        )
        candidates = materialize(
            candidates.join(buckets, ["group", "bucket"], "left_semi")
        )
        searches = unresolved.select(
            "group", "tier", col("bucket").alias("prefix"), "left"
        )

    # A budget that covers its whole group has no boundary bucket.
    thresholds = budgets.join(
        reduce(DataFrame.unionByName, resolved), ["group", "tier"], "left"
    )
    return thresholds.withColumn(
        "threshold", coalesce("threshold", lit(1 << POSITION_BITS))
    )


def _find_boundary_buckets(df: DataFrame, searches: DataFrame) -> DataFrame:
    """Find the bucket where each search exhausts its budget. ``left`` is the budget remaining before that bucket."""
    histogram = df.groupBy("group", "bucket").agg(
        F.sum("weight").alias("weight"),
        F.min("position").alias("first"),
        (F.min("position") < F.max("position")).alias("divisible"),
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("group", "tier").orderBy("bucket")
    ) - col("weight")
    return (
        histogram.withColumn("prefix", shiftright("bucket", _BITS_PER_PASS))
        .join(searches, ["group", "prefix"])
        .withColumn("left", col("left") - preceding_weight)
        .filter((col("left") >= 0) & (col("left") < col("weight")))
    )
