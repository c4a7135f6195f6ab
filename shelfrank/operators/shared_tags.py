"""Cold-start neighbors for products without a similarity list, based on the cosine similarity of their tag sets.

Sets of compatible sizes are joined on a *signature*, initially their rarest shared tag (prefix filtering; Bayardo, Ma
and Srikant, "Scaling Up All Pairs Similarity Search", 2007). When too many sets share a signature, it is extended
with the next shared tag to avoid comparing all pairs. The result is exact.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    bit_count,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from shelfrank.config import RECOMMENDATION_LIST_SIZE, SIMILARITY_THRESHOLD
from shelfrank.functions.numbers import rounded_sort_key
from shelfrank.operators.catalog import get_product_labels
from shelfrank.plans.limits import GROUP_ROWS
from shelfrank.plans.ranking import collect_sorted_list, top_n_per_group
from shelfrank.plans.shaping import evaluate_once, repartition_by_key
from shelfrank.plans.skew import Skew
from shelfrank.plans.workspace import materialize, materialize_with_metrics

# Signatures are extended only for sets with at most this many remaining tags, which bounds the fan-out.
_MAX_REMAINING_TAGS = 10
_SET_KEY = ("set_id", "warm")
_GROUP_KEY = ("signature", "size_class")


def find_cold_start_neighbors(
    products: DataFrame,
    neighbors: DataFrame,
    size: int = RECOMMENDATION_LIST_SIZE,
    floor: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return the ``size`` most similar *warm* products (with a similarity list) for each *cold* product (without one)."""
    if not 0 < floor < 1:
        raise ValueError(f"the floor must lie between 0 and 1: {floor}")
    warm_ids = neighbors.select("product_id", lit(True).alias("warm"))
    labeled = (
        get_product_labels(products, "tags")
        .filter(F.size("labels") > 0)
        .join(warm_ids, "product_id", "left")
    )
    tagged, metrics = materialize_with_metrics(
        labeled.select(
            "product_id",
            sort_array("labels").alias("tags"),
            isnotnull("warm").alias("warm"),
        )
    )
    # Deduplicate identical tag sets so each is searched once, keyed by its lowest product id.
    tag_sets = tagged.groupBy("tags", "warm").agg(F.min("product_id").alias("set_id"))
    pairs = _find_similar_sets(
        _sort_tags_by_frequency(tag_sets, metrics["rows"]), metrics["rows"], size, floor
    )

    by_score = rounded_sort_key("score").desc()
    lowest_ids = top_n_per_group(
        tagged.filter("warm"), ["tags"], ["product_id"], size
    ).groupBy("tags")
    members = lowest_ids.agg(
        F.min("product_id").alias("other_id"),
        collect_list("product_id").alias("members"),
    )
    top_sets = top_n_per_group(pairs, ["set_id"], [by_score, "other_id"], size).join(
        members.drop("tags"), "other_id"
    )
    candidates = top_sets.select(
        "set_id", explode("members").alias("similar_id"), "n_common", "score"
    )
    set_neighbors = top_n_per_group(
        candidates, ["set_id"], [by_score, "similar_id"], size
    ).join(tag_sets.drop("warm"), "set_id")
    cold = tagged.filter(~col("warm"))
    cold_neighbors = Skew.of(cold, "tags", row_count=metrics["rows"]).lookup(
        cold, set_neighbors, "tags"
    )
    return cold_neighbors.select(
        "product_id", "similar_id", "list_rank", "n_common", "score"
    )


def _sort_tags_by_frequency(tag_sets: DataFrame, set_count: int) -> DataFrame:
    """Sort each set's ``tags`` rarest first and add ``bits``, a 64-bit bitmap of their hashes."""
    set_tags = tag_sets.select(*_SET_KEY, explode("tags").alias("tag"))
    with_counts = Skew.of(set_tags, "tag", row_count=set_count).lookup(
        set_tags, set_tags.groupBy("tag").count(), "tag"
    )
    bits = expr("bit_or(shiftleft(1L, hash(tag) & 63))").alias("bits")
    by_set = repartition_by_key(with_counts, *_SET_KEY, row_count=set_count).groupBy(
        *_SET_KEY
    )
    return by_set.agg(collect_sorted_list("tag", ["count"]).alias("tags"), bits)


def _find_similar_sets(
    tag_sets: DataFrame, set_count: int, size: int, floor: float
) -> DataFrame:
    """Return scored pairs of a cold ``set_id`` and a warm ``other_id``, including at least each cold set's top ``size``."""
    group_rows = GROUP_ROWS.of(tag_sets.sparkSession)
    is_warm = col("warm")
    is_long = _remaining_tag_count() > _MAX_REMAINING_TAGS
    frontier = _init_signature_entries(tag_sets, floor)
    pair_dfs = []
    oversized_dfs = []
    while True:
        entries, metrics = materialize_with_metrics(
            _extend_signatures(frontier, floor), too_long=count_if(is_long)
        )
        counts = entries.groupBy(*_GROUP_KEY).agg(
            count_if(is_warm).alias("n_warm"), count_if(~is_warm).alias("n_cold")
        )
        oversized_keys = counts.filter(least("n_warm", "n_cold") > group_rows).select(
            *_GROUP_KEY
        )
        skew = Skew.of(entries, _GROUP_KEY, row_count=set_count)
        if oversized_keys.isEmpty():
            break
        regular = skew.lookup(entries, oversized_keys, _GROUP_KEY, "left_anti")
        oversized = materialize(
            skew.lookup(entries, oversized_keys, _GROUP_KEY, "left_semi")
        )
        # Among sets that overlap only on the signature, the smallest score highest against any other set.
        smallest_sets = top_n_per_group(
            oversized.filter(is_warm & ~is_long),
            _GROUP_KEY,
            [F.size("tags"), "set_id"],
            size,
        )
        pair_dfs += [
            _join_and_score_pairs(
                regular.filter(~is_warm), regular.filter(is_warm), skew, floor
            ),
            _join_and_score_pairs(
                oversized.filter(~is_warm & ~is_long), smallest_sets, skew, floor
            ),
        ]
        if metrics["too_long"]:
            oversized_dfs.append(oversized)
        frontier = oversized.filter(~is_long)

    pairs = reduce(
        DataFrame.union,
        pair_dfs,
        _join_and_score_pairs(
            entries.filter(~is_warm), entries.filter(is_warm), skew, floor
        ),
    )
    return (
        _add_long_set_pairs(pairs, reduce(DataFrame.union, oversized_dfs), size, floor)
        if oversized_dfs
        else pairs.distinct()
    )


def _add_long_set_pairs(
    pairs: DataFrame, oversized: DataFrame, size: int, floor: float
) -> DataFrame:
    """Add pairs from oversized groups in which either set has too many remaining tags to extend its signature.

    Within a group, warm sets with the same ``shape`` (total and remaining tag counts) share an upper bound on their
    score. Each cold set is first compared with only the lowest ids of each shape to establish a top-k cutoff. It is
    compared with the rest of a shape only if their upper bound could beat that cutoff.
    """
    is_long = (_remaining_tag_count() > _MAX_REMAINING_TAGS).alias("is_long")
    shape = struct(
        F.size("tags").alias("n_tags"), _max_overlap().alias("most"), is_long
    )
    skew = Skew.of(oversized, _GROUP_KEY)
    cold = oversized.filter(~col("warm"))
    warm = oversized.filter("warm").withColumn("shape", shape)
    seed_sets = materialize(
        top_n_per_group(warm, [*_GROUP_KEY, "shape"], ["set_id"], size + 1)
    )
    first_remaining_id = F.max(when(col("list_rank") > size, col("set_id")))
    shapes = seed_sets.groupBy(*_GROUP_KEY, "shape").agg(
        first_remaining_id.alias("rest")
    )

    norm = sqrt(F.size("tags").cast("double") * col("shape.n_tags"))
    upper_bound = least(_max_overlap(), "shape.most") / norm
    probes = skew.lookup(cold, shapes, _GROUP_KEY).filter(
        (is_long | col("shape.is_long")) & (upper_bound >= floor)
    )
    seed_pairs = _join_and_score_pairs(
        probes, seed_sets.filter(col("list_rank") <= size), skew, floor, within="shape"
    )
    known_pairs = materialize(pairs.union(seed_pairs).distinct())

    sort_key = struct((-rounded_sort_key("score")).alias("key"), "other_id")
    cutoffs = top_n_per_group(known_pairs, ["set_id"], [sort_key], size).filter(
        col("list_rank") == size
    )
    best_case_key = struct(
        (-rounded_sort_key(upper_bound)).alias("key"), col("rest").alias("other_id")
    )
    candidates = probes.filter(isnotnull("rest")).join(
        cutoffs.select("set_id", sort_key.alias("bar")), "set_id", "left"
    )
    candidates = candidates.filter(isnull("bar") | (best_case_key < col("bar")))
    return known_pairs.union(
        _join_and_score_pairs(candidates, warm, skew, floor, within="shape")
    ).distinct()


def _init_signature_entries(tag_sets: DataFrame, floor: float) -> DataFrame:
    """Emit an empty signature for each warm set in its own size class, and for each cold set in every compatible class."""
    min_size_ratio = when(col("warm"), 1.0).otherwise(floor * floor)
    min_class, max_class = (
        F.floor(log(4.0, greatest(F.size("tags") * r, lit(1))))
        for r in (min_size_ratio, 1 / min_size_ratio)
    )
    initial_cols = {"signature": array().cast("array<string>"), "position": lit(0)}
    return tag_sets.withColumn(
        "size_class", explode(sequence(min_class, max_class))
    ).withColumns(initial_cols)


def _extend_signatures(entries: DataFrame, floor: float) -> DataFrame:
    """Extend each signature by one subsequent tag, keeping the extensions with enough tags left to reach ``floor``."""
    positions = explode(sequence(col("position") + 1, F.size("tags")))
    extended = entries.filter(_remaining_tag_count() > 0).withColumn(
        "position", positions
    )
    extended = extended.withColumn(
        "signature", array_append("signature", element_at("tags", col("position")))
    )
    return extended.filter(_max_overlap() >= floor * floor * F.size("tags"))


def _join_and_score_pairs(
    cold: DataFrame,
    warm: DataFrame,
    skew: Skew,
    floor: float,
    within: str | None = None,
) -> DataFrame:
    """Score the cold-warm pairs in each group, optionally restricted to those that match on the ``within`` column.

    Two upper bounds on the overlap in the join condition prune nearly all pairs before their tags are intersected.
    The bitmap bound holds because each differing bit implies a tag that is in only one of the two sets.
    """
    columns = [
        *_GROUP_KEY,
        "set_id",
        "tags",
        "bits",
        F.size("tags"),
        _max_overlap(),
        within or lit(0),
    ]
    names = ("tags", "bits", "n_tags", "most", "part")
    cold = cold.select(*columns).toDF(*_GROUP_KEY, "set_id", *names)
    warm = warm.select(*columns).toDF(
        *_GROUP_KEY, "other_id", *(f"other_{name}" for name in names)
    )
    hamming_distance = bit_count(col("bits").bitwiseXOR(col("other_bits")))
    overlap_bound = least(
        "most",
        "other_most",
        (col("n_tags") + col("other_n_tags") - hamming_distance) / 2,
    )
    norm = sqrt(col("n_tags").cast("double") * col("other_n_tags"))

    candidates = skew.lookup(warm, cold, _GROUP_KEY).filter(
        (col("part") == col("other_part")) & (overlap_bound >= floor * norm)
    )
    with_overlap = evaluate_once(
        candidates,
        F.size(array_intersect("tags", "other_tags")).cast("bigint").alias("n_common"),
    )
    scored = with_overlap.select(
        "set_id", "other_id", "n_common", (col("n_common") / norm).alias("score")
    )
    return scored.filter(rounded_sort_key("score") > rounded_sort_key(lit(floor)))


def _remaining_tag_count() -> Column:
    return F.size("tags") - col("position")


def _max_overlap() -> Column:
    """Return the maximum overlap with another set, given that the signature holds their rarest shared tags."""
    return F.size("signature") + _remaining_tag_count()
