"""Mix sources to target weights with hash-threshold sampling, using only DataFrame functions.

Every document has a deterministic pseudo-random position. A source's target is met by full passes over the source plus
the documents below a threshold position, which is found from histograms of word counts per hash bucket. Documents are
never sorted, and applying a plan is a filter on the scan.

Documents are never split, so a long one at the threshold can make a source miss its target. The source's positions are
then rehashed, which gives a different *order* with different documents at the thresholds.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from shelfrank.llm.selection import find_thresholds, random_position
from shelfrank.plans.joins import fits_broadcast
from shelfrank.plans.skew import Skew
from shelfrank.plans.workspace import materialize, materialize_with_metrics

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    ``weights`` maps sources to weights; unlisted sources have weight 0. A sequence is instead assigned round-robin
    to the sources in code point order, nulls last. Each of ``budgets`` is the size of one mix as a multiple of the
    corpus size; a smaller mix is a subset of every larger one. Each source is capped at ``max_passes`` times its
    size, and any shortfall is redistributed to the others by weight. A source uses the first of ``max_orders`` hash
    orders whose relative error is within ``tolerance`` for all its targets, or else the one with the lowest error.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    budgets: Sequence[float] = (1.0,)
    max_passes: int = 2
    seed: int = 0
    tolerance: float = 0.01
    max_orders: int = 16


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan computed from a ``MixConfig`` for one corpus."""

    recipe: MixConfig
    sizes: DataFrame  # one narrow row per document
    quotas: DataFrame  # one row per source and budget
    quota_count: int

    def report(self) -> DataFrame:
        """Return one row per document and budget.

        Columns: ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, ``taken`` (words
        sampled), ``copies`` (times the document is sampled), ``source`` and ``budget``.
        """
        budget = lit([float(budget) for budget in self.recipe.budgets])[col("tier")]
        report_df = self._with_copies(self.sizes, self.quotas)
        report_df = report_df.withColumns(
            {"taken": col("size") * col("copies"), "budget": budget}
        )
        return report_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "copies",
            "source",
            "budget",
        )

    def apply(self, docs: DataFrame, tier: int = 0) -> DataFrame:
        """Return the mix for ``budgets[tier]``: each row of ``docs``, unchanged, once per sampled copy."""
        df = docs.select(struct("*").alias("row"), *_sampling_columns(self.recipe.seed))
        df = self._with_copies(df, self.quotas.filter(col("tier") == tier))
        return df.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")

    def _with_copies(self, df: DataFrame, quotas: DataFrame) -> DataFrame:
        joined = _join_sources(df, quotas, self.quota_count, self.sizes)
        return joined.withColumn(
            "copies",
            col("passes") + (_position_in_order() < col("threshold")).cast("int"),
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Compute each source's pass count and sampling threshold for ``docs`` (``doc_id``, ``source``, ``text``).

    Documents are never split, so a source misses its target by at most half a document. Null is treated as a separate
    source, and null or blank text has size 0. Rows with the same id and text are each counted and get the same number
    of copies. Empty input produces an empty plan.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            *_sampling_columns(config.seed),
            word_count.alias("size")
        )
    )
    totals = materialize(
        sizes.groupBy("group", "source").agg(F.sum("size").alias("source_size"))
    )
    sources, metrics = materialize_with_metrics(
        _with_source_weights(totals, config.weights), words=F.sum("source_size")
    )

    cap = col("source_size") * config.max_passes
    levels = [
        _water_filling_level(sources, cap, budget * (metrics["words"] or 0))
        for budget in config.budgets
    ]
    budgets = (
        sources.select("*", posexplode(lit(levels)).alias("tier", "level"))
        .select(
            "group",
            "tier",
            "source_size",
            least(cap, col("share") * col("level")).alias("target"),
        )
        .withColumn(
            "passes", coalesce(try_divide("target", "source_size").cast("int"), lit(0))
        )
        .withColumn(
            "budget",
            greatest(col("target") - col("passes") * col("source_size"), lit(0.0)),
        )
    )
    needs_retry = col("miss") > config.tolerance
    quotas, metrics = materialize_with_metrics(
        _compute_quotas(sizes, budgets, 1, config.tolerance), off=count_if(needs_retry)
    )
    if metrics["off"] and config.max_orders > 1:
        retry_budgets = quotas.filter(needs_retry).select(*budgets.columns)
        retry_sizes = _join_sources(
            sizes, retry_budgets.select("group").distinct(), metrics["off"], sizes
        )
        retry_quotas = _compute_quotas(
            retry_sizes, retry_budgets, config.max_orders, config.tolerance
        )
        quotas = materialize(quotas.filter(~needs_retry).unionByName(retry_quotas))
    return MixPlan(config, sizes, quotas.drop("budget"), metrics["rows"])


def _compute_quotas(
    sizes: DataFrame, budgets: DataFrame, num_orders: int, tolerance: float
) -> DataFrame:
    """Add the source's chosen ``order``, the ``threshold`` in it, and its max relative error ``miss`` to each budget."""
    order_index = explode(lit(list(range(num_orders))))
    trial_key = struct("group", "order")
    trial_sizes = sizes.withColumn("order", order_index).select(
        trial_key, _position_in_order(), "size"
    )
    trial_budgets = budgets.withColumn("order", order_index).withColumn(
        "group", trial_key
    )
    thresholds = find_thresholds(
        trial_sizes.toDF("group", "position", "weight"), trial_budgets
    ).withColumn("group", col("group.group"))

    max_error = F.max(coalesce(try_divide("miss", "target"), lit(0.0))).over(
        Window.partitionBy("group", "order")
    )
    rank = F.rank().over(
        Window.partitionBy("group").orderBy(greatest("miss", lit(tolerance)), "order")
    )
    ranked = (
        thresholds.repartition("group")
        .withColumn("miss", max_error)
        .withColumn("rank", rank)
    )
    threshold = when(col("budget") > 0, col("threshold")).otherwise(0)
    return (
        ranked.filter(col("rank") == 1).drop("rank").withColumn("threshold", threshold)
    )


def _position_in_order() -> Column:
    return when(col("order") == 0, col("position")).otherwise(
        random_position(0, "order", "position")
    )


def _join_sources(
    df: DataFrame, lookup_df: DataFrame, row_count: int, sizes: DataFrame
) -> DataFrame:
    """Join documents by source to a lookup table of ``row_count`` rows, detecting skew on the narrow ``sizes``."""
    if fits_broadcast(df.sparkSession, row_count):
        return df.join(broadcast(lookup_df), "group")
    return Skew.of(sizes, "group").lookup(df, lookup_df, "group", salt_by=["position"])


def _sampling_columns(seed: int) -> list[Column]:
    # The prefix gives the null source a non-null join key that sorts last.
    group = coalesce(concat(lit("0"), col("source")), lit("1"))
    return [
        group.alias("group"),
        random_position(seed, "doc_id", "text").alias("position"),
    ]


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Add each source's weight as the ``share`` column."""
    if isinstance(weights, Mapping):
        pairs = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            pairs, "name string, share double"
        )
        return sources.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        ).fillna({"share": 0.0})

    # There may be millions of sources, so number them per range partition. Only the partition counts go to one task.
    partitioned = materialize(
        sources.repartitionByRange("group").withColumn("range", spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", preceding_count.alias("offset"))
    )
    rank = (
        col("offset")
        + row_number().over(Window.partitionBy("range").orderBy("group"))
        - 1
    )
    share = lit([float(weight) for weight in weights])[
        (rank % len(weights)).cast("int")
    ]
    return partitioned.join(broadcast(offsets), "range").select(
        *sources.columns, share.alias("share")
    )


def _water_filling_level(sources: DataFrame, cap: Column, target_words: float) -> float:
    """Return the words per unit weight at which the sources, each limited to ``cap``, total ``target_words``."""
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = col("share") * level >= cap
        capped_count, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("share"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return level
        level = (target_words - capped_words) / uncapped_weight
        prev_capped_count = capped_count
