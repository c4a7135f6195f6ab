"""Purge accounts with a disproportionate share of the ratings, such as a guest account shared by many visitors."""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit

from shelfrank import tables
from shelfrank.functions.numbers import finite_or_null
from shelfrank.jobs import statistics
from shelfrank.jobs.in_force import follow_ratings
from shelfrank.operators.recents import KEY_PREFIX
from shelfrank.plans.joins import isin_integers
from shelfrank.plans.parallel import side_by_side
from shelfrank.sources.store import SourceOffset, Store
from shelfrank.tables import TableSpec

DOMINANT_SHARE = Fraction(1, 200)
# Up to 1 / share accounts can be dominant and their ids are inlined into query plans, so the share needs a minimum.
_MIN_SHARE = Fraction(1, 10_000)


def purge_dominant_accounts(
    store: Store, run_id: str, share: Fraction = DOMINANT_SHARE
) -> DataFrame:
    """Delete accounts with at least ``share`` of all ratings from the ratings, the cache and the model.

    The accounts are selected once and recorded in ``purged_accounts``. Each table is then overwritten atomically, and
    the statistics are recomputed. Rerunning with the same ``run_id`` resumes an interrupted purge of the same accounts.

    Return, per product, the removed and remaining rating counts and the mean rating before and after the purge.
    """
    if share < _MIN_SHARE:
        raise ValueError(
            f"an account with less than {_MIN_SHARE} of the ratings does not dominate them"
        )
    idempotency_key = SourceOffset(f"purge-{run_id}", 0)
    ratings_df = store.in_force(tables.RATINGS)
    audit_table = store.table(tables.PURGED_ACCOUNTS)
    report_table = store.table(tables.PURGE_REPORT)
    counts_df = (
        ratings_df.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("n_ratings"))
    )
    dominant_df = counts_df.filter(
        col("n_ratings") * share.denominator >= ratings_df.count() * share.numerator
    )
    audit_table.append(dominant_df.withColumn("run", lit(run_id)), idempotency_key)

    user_ids = [
        row["user_id"]
        for row in audit_table.read().filter(col("run") == run_id).collect()
    ]
    is_purged_user = isin_integers("user_id", user_ids)
    pre_purge_aggs = count_if(is_purged_user).alias("n_removed"), avg(
        finite_or_null("rating")
    ).alias("avg_before")
    pre_purge_df = report_table.overwrite(
        ratings_df.groupBy("product_id").agg(*pre_purge_aggs), idempotency_key
    )

    history_table = store.table(tables.RATINGS)
    if (
        merged_table := store.merged_form(tables.RATINGS)
    ) and history_table.position_in(idempotency_key.source) is None:
        # Record the history's next version first, so the purge is not taken for a reload that supersedes the merged ratings.
        next_history_offset = SourceOffset(
            history_table.spec.name, history_table.version + 1
        )
        store.table(merged_table.spec).overwrite(
            merged_table.read().filter(~is_purged_user), next_history_offset
        )

    def delete_rows(spec: TableSpec, condition: Column) -> None:
        store.table(spec).overwrite(
            store.read(spec).filter(~condition.eqNullSafe(True)), idempotency_key
        )

    delete_conditions = {
        tables.RATINGS: is_purged_user,
        tables.RECENT_LISTS: col("list_key").isin(
            [f"{KEY_PREFIX}{user_id}" for user_id in user_ids]
        ),
        tables.USER_FACTORS: is_purged_user,
        tables.FACTOR_MODEL: (col("kind") == "user")
        & isin_integers("owner_id", user_ids),
    }
    side_by_side(
        store.spark,
        *(
            partial(delete_rows, *item)
            for item in delete_conditions.items()
            if store.has(item[0])
        ),
    )
    statistics.recount(store)
    follow_ratings(store)

    report_df = statistics.with_product_totals(pre_purge_df, store).withColumnRenamed(
        "total_count", "n_ratings"
    )
    return report_df.fillna({"n_ratings": 0}).select(
        "product_id", "n_removed", "n_ratings", "avg_before", "avg_rating"
    )
