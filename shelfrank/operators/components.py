"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each iteration draws a new
pseudo-random node order and merges every node into the minimum of itself and its neighbors. The graph never grows and
loses a constant fraction of its nodes in expectation, so even a long chain needs only a logarithmic number of
iterations. Contraction stops once the remaining edge count is small enough for a single task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from shelfrank.plans.limits import HOT_KEY_ROWS
from shelfrank.plans.skew import Skew
from shelfrank.plans.workspace import IterationCheckpointer, materialize_with_metrics


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge to another. A component id is one of its node ids.

    ``raw_edges`` has two id columns. Edge direction and duplicates are ignored.
    """
    checkpointer = IterationCheckpointer()
    contractions = []
    with checkpointer.next_step():
        edges, edge_metrics = materialize_with_metrics(_normalize_edges(raw_edges))
    while not contractions or edge_metrics["rows"] > HOT_KEY_ROWS.of(
        raw_edges.sparkSession
    ):
        leaders, node_metrics = materialize_with_metrics(
            _choose_leaders(edges, seed=len(contractions))
        )
        contractions.append((leaders, node_metrics["rows"]))
        skew = Skew.of(edges, "low", "high", row_count=node_metrics["rows"])
        for endpoint in ("low", "high"):
            edges = skew.lookup(
                edges, leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint
            )
        with checkpointer.next_step():
            edges, edge_metrics = materialize_with_metrics(
                _normalize_edges(edges.select("low_leader", "high_leader"))
            )

    components = edges.coalesce(1).mapInArrow(
        _union_find, "node bigint, component bigint"
    )
    for leaders, node_count in reversed(contractions):
        skew = Skew.of(leaders, "leader", row_count=node_count)
        joined = skew.lookup(
            leaders, components.toDF("leader", "component"), "leader", "left"
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        least(*edges.columns).alias("low"), greatest(*edges.columns).alias("high")
    )
    return endpoints.filter(col("low") < col("high")).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    low_hash = xxhash64("low", lit(seed))
    high_hash = xxhash64("high", lit(seed))
    candidates = edges.select(
        explode(array("low", "high")).alias("node"),
        when(low_hash <= high_hash, col("low")).otherwise(col("high")).alias("leader"),
        least(low_hash, high_hash).alias("draw"),
    )
    return candidates.groupBy("node").agg(min_by("leader", "draw").alias("leader"))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on the small set of edges remaining after contraction."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for low, high in zip(batch["low"].to_pylist(), batch["high"].to_pylist()):
            parent[find_root(high)] = find_root(low)
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )
