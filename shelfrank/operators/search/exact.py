"""Exact similarity search that scales to any number of queries and targets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.functions.numbers import rounded_sort_key
from shelfrank.operators.arrays import to_unit_vectors, lookup_indices, to_matrix
from shelfrank.operators.search.block import MATCHES_SCHEMA, TargetBlock, MatchRule
from shelfrank.operators.search.cells import CellIndex, split_by_norm
from shelfrank.operators.search.lanes import match_in_lanes
from shelfrank.operators.search.tiles import (
    match_in_tiles,
    route_queries,
    get_rows_per_tile,
)
from shelfrank.plans.joins import broadcast_if_small
from shelfrank.plans.limits import VECTOR_BLOCK_ROWS
from shelfrank.plans.parallel import side_by_side
from shelfrank.plans.ranking import collect_sorted_list, top_n_per_group
from shelfrank.plans.shaping import repartition_by_key
from shelfrank.plans.skew import Skew
from shelfrank.plans.workspace import materialize, materialize_with_metrics


def find_matches(
    queries: DataFrame,
    targets: DataFrame,
    rule: MatchRule,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return one row of ``id`` and ``matches`` for each query that has at least one match.

    ``excluded`` holds pairs of query ``id`` and ``target_id`` that are filtered out before the limit is applied.
    """
    count, query_count = side_by_side(
        queries.sparkSession, targets.count, queries.count
    )
    if not count or not query_count:
        return queries.sparkSession.createDataFrame([], MATCHES_SCHEMA)
    queries = repartition_by_key(queries, "id", row_count=query_count).withColumn(
        "bar", lit(float(rule.floor))
    )
    if count <= VECTOR_BLOCK_ROWS.of(targets.sparkSession):
        return _match_with_broadcast(queries, targets, rule, excluded)
    search = _match_with_cell_index if rule.cosine else _match_largest_norms_first
    return search(queries, targets, count, rule, excluded)


def _match_largest_norms_first(
    queries: DataFrame,
    targets: DataFrame,
    count: int,
    rule: MatchRule,
    excluded: DataFrame | None,
) -> DataFrame:
    """Search one broadcast block of the targets with the largest whitened norms, then the rest where needed.

    These targets produce the highest dot products, so the first pass resolves most queries. A query goes on to the
    cell index only if one of the remaining targets could still enter its top k.
    """
    high_norm_targets, remaining_targets, frame, norm_cutoff = split_by_norm(
        targets, count, VECTOR_BLOCK_ROWS.of(targets.sparkSession)
    )
    if high_norm_targets.isEmpty():
        return _match_with_cell_index(queries, targets, count, rule, excluded)

    schema = f"{MATCHES_SCHEMA}, features array<double>, bar double"
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def match_and_emit_unresolved(
        block: TargetBlock, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield the match lists, followed by the unresolved queries with their updated score thresholds."""
        matches = pa.concat_tables(
            [empty_table, *map(pa.table, block.match(batch))], promote_options="default"
        )
        thresholds = np.maximum(
            batch["bar"].to_numpy(), _cutoff_scores(matches, batch["id"], rule.limit)
        )
        updated_queries = pa.table(
            {"id": batch["id"], "features": batch["features"], "bar": thresholds}
        )
        unresolved = updated_queries.filter(
            frame.needed_reach(to_matrix(batch["features"]), thresholds) <= norm_cutoff
        )
        yield from pa.concat_tables(
            [matches, unresolved], promote_options="default"
        ).combine_chunks().to_batches()

    first_pass = _match_with_broadcast(
        queries, high_norm_targets, rule, excluded, match_and_emit_unresolved, schema
    )
    first_pass, metrics = materialize_with_metrics(first_pass, open=F.count("bar"))
    initial_matches = first_pass.where(isnull("bar")).select("id", "matches")
    if not metrics["open"]:
        return initial_matches
    unresolved_queries = first_pass.where(isnotnull("bar")).drop("matches")
    ids = broadcast_if_small(unresolved_queries.select("id"), metrics["open"])
    excluded = None if excluded is None else excluded.join(ids, "id", "left_semi")
    extra_matches = _match_with_cell_index(
        repartition_by_key(unresolved_queries, "id", row_count=metrics["open"]),
        remaining_targets,
        remaining_targets.count(),
        rule,
        excluded,
    )
    return initial_matches.join(ids, "id", "left_anti").union(
        _merge_top_matches(
            initial_matches.join(ids, "id", "left_semi").union(extra_matches), rule
        )
    )


def _match_with_cell_index(
    queries: DataFrame,
    targets: DataFrame,
    count: int,
    rule: MatchRule,
    excluded: DataFrame | None,
) -> DataFrame:
    if rule.limit and excluded is None:
        # Among identical vectors, only the lowest ids can be in the top k. Keep one extra in case one is the query.
        candidates = top_n_per_group(
            targets, ["features"], ["id"], rule.limit + 1
        ).select("id", "features")
        targets, metrics = materialize_with_metrics(candidates)
        count = metrics["rows"]
    # Shuffling a query to a cell costs as much as computing thousands of scores, so cells are nearly as large as tiles.
    index = CellIndex.of(
        targets,
        count,
        get_rows_per_tile(targets.sparkSession) // 2 + 1,
        by_length=not rule.cosine,
    )
    return _probe_cells(queries, index, rule, excluded)


def _match_with_broadcast(
    queries: DataFrame,
    targets: DataFrame,
    rule: MatchRule,
    excluded: DataFrame | None,
    step: Callable[
        [TargetBlock, pa.RecordBatch], Iterator[pa.RecordBatch]
    ] = TargetBlock.match,
    schema: str = MATCHES_SCHEMA,
) -> DataFrame:
    """Broadcast the targets and match each query partition locally. The caller must check that the targets are few."""
    target_table = targets.toArrow()
    broadcast_targets = queries.sparkSession.sparkContext.broadcast(
        (target_table["id"].to_numpy(), to_matrix(target_table["features"]))
    )
    if excluded is not None:
        # Only the broadcast targets are relevant, which bounds each exclusion set by the block size.
        target_ids = broadcast(targets.select(col("id").alias("target_id")))
        exclusions = excluded.join(target_ids, "target_id", "left_semi")
        skew = Skew.of(excluded, "id")
        if skew.has_hot("id"):
            exclusions = exclusions.where(~skew.is_hot("id")).union(
                exclusions.where(skew.is_hot("id")).distinct()
            )
        # Few of a query's pairs share an input split, so partial aggregation before the shuffle would only add a sort.
        exclusion_sets = (
            exclusions.repartition("id")
            .groupBy("id")
            .agg(collect_set("target_id").alias("excluded"))
        )
        queries = queries.join(exclusion_sets, "id", "left")

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TargetBlock(*broadcast_targets.value, rule)
        for batch in filter(len, batches):
            yield from step(block, batch)

    return queries.mapInArrow(match_partition, schema)


def _probe_cells(
    queries: DataFrame, index: CellIndex, rule: MatchRule, excluded: DataFrame | None
) -> DataFrame:
    """Probe every cell whose upper bound reaches the query's score threshold.

    With a limit, each query first probes its nearest cell in the highest-norm band to tighten that threshold.
    """
    bands, frame = index.bands, index.frame
    cell_ids = np.concatenate([band.numbers for band in bands])

    def get_directions(chunk: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(chunk["features"])
        return to_unit_vectors(frame.queries(vectors) if frame else vectors)

    def is_nearest_cell(chunk: pa.RecordBatch) -> np.ndarray:
        cosines = get_directions(chunk) @ bands[0].centers.T
        return np.arange(cosines.shape[1]) == cosines.argmax(axis=1)[:, None]

    def can_reach_threshold(chunk: pa.RecordBatch) -> np.ndarray:
        upper_bounds = np.hstack(
            [band.best_cosine(get_directions(chunk)) for band in bands]
        )
        thresholds = chunk["bar"].to_numpy()
        if frame:
            upper_bounds = upper_bounds.clip(min=0) * np.concatenate(
                [band.longest for band in bands]
            )
            thresholds = frame.needed_reach(to_matrix(chunk["features"]), thresholds)
        return upper_bounds >= thresholds[:, None]

    if not rule.limit and excluded is None:
        return match_in_lanes(
            queries, index.members, cell_ids, can_reach_threshold, rule
        )
    if not rule.limit:
        partial_matches = match_in_tiles(
            route_queries(queries, cell_ids, can_reach_threshold), index, rule, excluded
        )
        return partial_matches.groupBy("id").agg(
            sort_array(flatten(collect_list("matches"))).alias("matches")
        )

    initial_matches = match_in_tiles(
        route_queries(queries, bands[0].numbers, is_nearest_cell),
        index,
        rule,
        excluded,
        one_shard=True,
    )
    probes = route_queries(
        _with_bars_of(initial_matches, queries, rule), cell_ids, can_reach_threshold
    )
    return _merge_top_matches(match_in_tiles(probes, index, rule, excluded), rule)


def _with_bars_of(matches: DataFrame, queries: DataFrame, rule: MatchRule) -> DataFrame:
    """Raise each query's score threshold (``bar``) to its ``rule.limit``-th best score, if it has that many matches."""
    cutoffs = matches.select(
        "id", get("matches", rule.limit - 1)["score"].alias("to_beat")
    )
    return queries.join(cutoffs, "id", "left").select(
        "id", "features", greatest("to_beat", "bar").alias("bar")
    )


def _cutoff_scores(matches: pa.Table, ids: pa.Array, limit: int) -> np.ndarray:
    """Return the ``limit``-th best score for each id, or -inf if it has fewer matches."""
    full_lists = matches.filter(
        pc.equal(pc.list_value_length(matches["matches"]), limit)
    )
    scores = pc.struct_field(
        pc.list_flatten(full_lists["matches"]), "score"
    ).to_numpy()[limit - 1 :: limit]
    return np.append(scores, -np.inf)[lookup_indices(full_lists["id"], ids)]


def _merge_top_matches(partial_matches: DataFrame, rule: MatchRule) -> DataFrame:
    order = [
        -(rounded_sort_key("match.score") if rule.cosine else col("match.score")),
        col("match.id"),
    ]
    top_matches = top_n_per_group(
        partial_matches.select("id", explode("matches").alias("match")),
        ["id"],
        order,
        rule.limit,
    )
    return top_matches.groupBy("id").agg(
        collect_sorted_list("match", order).alias("matches")
    )
