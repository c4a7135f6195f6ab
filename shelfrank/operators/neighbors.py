"""Stored neighbor lists: one row per product, with an array ``recs`` of similar products and their scores.

Stored lists may be unsorted, asymmetric or malformed. An entry is valid if it has a product id and a finite score.
Valid entries are deduplicated by product, keeping the last one. Lists are cleaned and sorted without being exploded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfrank.config import SIMILARITY_THRESHOLD
from shelfrank.functions.numbers import rounded_sort_key, is_finite
from shelfrank.operators.components import connected_components
from shelfrank.plans.ranking import explode_with_rank
from shelfrank.plans.shaping import evaluate_once, repartition_to_cores
from shelfrank.plans.skew import Skew
from shelfrank.plans.workspace import materialize_with_metrics

EDGE_KEY = ("product_id", "similar_id")
_SYMMETRY_TOLERANCE = 1e-9
_CHANGE_TOLERANCE = 1e-6


def clean_neighbor_lists(
    neighbors: DataFrame, skip_repartition: bool = False
) -> DataFrame:
    """Drop invalid entries and deduplicate each list. Entry order is not guaranteed.

    Input read from only a few files is first repartitioned across all cores, unless ``skip_repartition`` is set.
    """
    valid_entries = col("sound")
    has_duplicates = size(array_distinct(valid_entries["product_id"])) < size(
        valid_entries
    )
    keyed_entries = transform(
        valid_entries,
        lambda e, i: struct(
            e["product_id"].alias("id"), (-i).alias("age"), e.alias("entry")
        ),
    )
    lists = (
        neighbors if skip_repartition else repartition_to_cores(neighbors, "product_id")
    )
    lists = evaluate_once(lists, _valid_entries().alias("sound"))
    lists = evaluate_once(
        lists, when(has_duplicates, sort_array(keyed_entries)).alias("by_id")
    )
    deduplicated = F.filter(
        "by_id", lambda e, i: ~e["id"].eqNullSafe(get("by_id", i - 1)["id"])
    )["entry"]
    lists = evaluate_once(lists, coalesce(deduplicated, valid_entries).alias("winners"))
    return lists.select("product_id", col("winners").alias("recs"))


def rank_neighbor_lists(
    neighbors: DataFrame, round_sort_key: bool = False, skip_repartition: bool = False
) -> DataFrame:
    """Clean the lists, drop empty ones and sort each by descending score, breaking ties by lowest id.

    With ``round_sort_key``, scores are compared to nine decimal places.
    """

    def with_sort_key(entry: Column) -> Column:
        score = rounded_sort_key(entry["score"]) if round_sort_key else entry["score"]
        return struct((-score).alias("key"), entry.alias("entry"))

    lists = clean_neighbor_lists(neighbors, skip_repartition).filter(size("recs") > 0)
    return lists.withColumn(
        "recs", sort_array(transform("recs", with_sort_key))["entry"]
    )


def explode_to_edges(lists: DataFrame) -> DataFrame:
    """Explode the lists to one row per entry, with ``product_id``, ``similar_id``, ``score`` and ``list_rank``."""
    entries = explode_with_rank(
        lists.select(col("product_id").alias("owner_id"), "recs"), "recs"
    )
    return entries.select("owner_id", "product_id", "score", "list_rank").toDF(
        *EDGE_KEY, "score", "list_rank"
    )


def audit_neighbor_lists(
    neighbors: DataFrame, floor: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Report each list's violations of the similarity matrix invariants.

    A freshly built matrix is symmetric and has only valid entries, scores above ``floor`` and no self-references.
    """
    edges = explode_to_edges(clean_neighbor_lists(neighbors))
    reverse_edges = edges.select("similar_id", "product_id", "score").toDF(
        *EDGE_KEY, "mirror"
    )
    is_not_self = col("similar_id") != col("product_id")
    checks = {
        "n_low": col("score") <= floor,
        "n_one_way": isnull("mirror"),
        "n_unequal": F.abs(col("score") - col("mirror")) > _SYMMETRY_TOLERANCE,
    }
    violations = (
        edges.join(reverse_edges.hint("merge"), list(EDGE_KEY), "left")
        .groupBy("product_id")
        .agg(
            count("*").alias("n_neighbors"),
            bool_or(~is_not_self).alias("has_self"),
            *(
                count_if(is_not_self & failed).alias(name)
                for name, failed in checks.items()
            ),
        )
    )
    list_size = size("recs").cast("bigint")
    entry_counts = neighbors.select(
        "product_id",
        list_size.alias("n_entries"),
        (list_size - size(_valid_entries())).alias("n_broken"),
    )
    defaults = {"n_neighbors": 0, "has_self": False, **dict.fromkeys(checks, 0)}
    return entry_counts.join(violations, "product_id", "left").fillna(defaults)


def diff_neighbor_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two sets of lists, returning every edge with its ``old_score``, ``new_score`` and ``change_kind``."""
    old_edges, new_edges = (
        explode_to_edges(clean_neighbor_lists(lists)).select(
            *EDGE_KEY, col("score").alias(name)
        )
        for lists, name in ((old, "old_score"), (new, "new_score"))
    )
    change_kind = (
        when(isnull("old_score"), "inserted")
        .when(isnull("new_score"), "deleted")
        .when(
            F.abs(col("old_score") - col("new_score")) <= _CHANGE_TOLERANCE, "unchanged"
        )
        .otherwise("updated")
    )
    return old_edges.join(new_edges, list(EDGE_KEY), "full").withColumn(
        "change_kind", change_kind
    )


def find_product_clusters(
    neighbors: DataFrame, floor: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find the connected components over edges scoring above ``floor``, labeling each with its lowest product id."""
    edges = (
        explode_to_edges(clean_neighbor_lists(neighbors))
        .filter(col("score") > floor)
        .select(*EDGE_KEY)
    )
    components = connected_components(edges).toDF("product_id", "island")
    all_products = neighbors.select("product_id").join(components, "product_id", "full")
    members, metrics = materialize_with_metrics(
        all_products.withColumn("island", coalesce("island", "product_id"))
    )
    clusters = members.groupBy("island").agg(
        F.min("product_id").alias("family_id"), count("*").alias("family_size")
    )
    return (
        Skew.of(members, "island", row_count=metrics["rows"])
        .lookup(members, clusters, "island")
        .drop("island")
    )


def _valid_entries() -> Column:
    return F.filter(
        "recs",
        lambda entry: entry["product_id"].isNotNull() & is_finite(entry["score"]),
    )
