"""Test mix targets against an iterative reallocation reference, and thresholds against a sort-based one."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfrank.llm import queries
from shelfrank.llm.mixing import MixConfig, plan_mix
from shelfrank.llm.selection import find_thresholds
from tests.llm.corpus import make_edge_case_rows, split_words
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings


def reference_targets(sizes):
    weights = {
        source: (3, 1, 2)[i % 3]
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    targets = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_mix_matches_targets(report, docs):
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in docs
    ]
    assert_same_rows([row[:4] for row in report], expected)
    assert all(
        row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 2
        for row in report
    )
    for source, target in targets.items():
        rows = [row for row in report if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )


def test_sample_mix_meets_targets(spark, sample_dir, sample_docs):
    docs = [(doc["doc_id"], doc["text"], doc["source"]) for doc in sample_docs]
    report_df = queries.source_mix(spark, sample_dir)
    assert_mix_matches_targets(report_df.collect(), docs)
    for _, target, sampled_words in (
        report_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_words == pytest.approx(target, rel=queries.MIX_CONFIG.tolerance)


@pytest.mark.parametrize("plans", [{}, LARGE_DATA_CONF], ids=["small", "huge"])
def test_edge_case_mix_matches_report_and_preserves_columns(spark, odd_docs, plans):
    with settings(
        spark, {**plans, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan = plan_mix(odd_docs, queries.MIX_CONFIG)
        report = plan.report().collect()
        mixed_rows = plan.apply(odd_docs.repartition(3)).collect()
    assert_mix_matches_targets(
        report,
        [(doc_id, text, source) for doc_id, text, _, source in make_edge_case_rows()],
    )
    assert Counter(row["doc_id"] for row in mixed_rows) == Counter(
        r["doc_id"] for r in report for _ in range(r["copies"])
    )
    assert set(mixed_rows) <= set(odd_docs.collect())


def test_mixes_are_nested_and_exclude_unlisted_sources(spark):
    source_expr = "elt(int(id % 3) + 1, 'x', 'y', 'z') AS source"
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'a b' AS text", source_expr
    )
    report_pdf = (
        plan_mix(docs_df, MixConfig({"x": 3, "y": 1}, budgets=(0.1, 0.4, 1.2)))
        .report()
        .toPandas()
    )
    assert (
        np.diff(
            report_pdf.pivot(index="doc_id", columns="budget", values="copies"), axis=1
        )
        >= 0
    ).all()
    sampled_words = report_pdf.pivot_table("taken", "source", "budget", "sum")
    assert sampled_words.to_numpy().tolist() == [
        [4500, 18_000, 40_000],
        [1500, 6000, 32_000],
        [0, 0, 0],
    ]


def test_trying_multiple_orderings_meets_nested_targets_with_long_documents(spark):
    text_expr = "repeat('a ', if(id % 20 = 0, 400, 20)) AS text"
    docs_df = spark.range(1800).selectExpr(
        "id AS doc_id", text_expr, "string(id DIV 200) AS source"
    )

    def max_relative_error(max_orders):
        report_pdf = (
            plan_mix(docs_df, MixConfig(budgets=(0.5, 0.8), max_orders=max_orders))
            .report()
            .toPandas()
        )
        assert (
            np.diff(
                report_pdf.pivot(index="doc_id", columns="budget", values="copies"),
                axis=1,
            )
            >= 0
        ).all()
        grouped = report_pdf.groupby(["source", "budget"])
        return (grouped["taken"].sum() / grouped["target"].max() - 1).abs().max()

    assert max_relative_error(16) <= MixConfig.tolerance < max_relative_error(1)


def test_thresholds_match_sort_based_selection_with_clustered_positions(spark):
    rng = random.Random(0)
    budgets = [0.0, 0.2, 100.2, 777.2, 1e9]
    rows = [
        (group, rng.randrange(2**bits), rng.randrange(9))
        for group, bits in [(0, 60), (1, 7)] * 300
    ]
    budget_rows = [
        (group, *budget) for group in range(3) for budget in enumerate(budgets)
    ]
    threshold_rows = find_thresholds(
        spark.createDataFrame(rows, "group int, position bigint, weight bigint"),
        spark.createDataFrame(budget_rows, "group int, tier int, budget double"),
    ).collect()

    def sum_weight_below(group, threshold):
        return sum(
            weight
            for row_group, position, weight in rows
            if row_group == group and position < threshold
        )

    assert len(threshold_rows) == len(budget_rows)
    for group, _, budget, threshold, abs_error in threshold_rows:
        candidate_totals = [
            sum_weight_below(group, cutoff)
            for cutoff in (2**60, *(position for _, position, _ in rows))
        ]
        assert sum_weight_below(group, threshold) == min(
            candidate_totals, key=lambda total: abs(total - budget)
        )
        assert abs_error == (
            pytest.approx(abs(sum_weight_below(group, threshold) - budget))
            if budget < max(candidate_totals)
            else None
        )


def test_empty_or_blank_input_produces_empty_mix(odd_docs, no_docs):
    assert plan_mix(no_docs, queries.MIX_CONFIG).report().count() == 0
    blank_df = odd_docs.where("doc_id IN (-9, -6, -3)")
    assert plan_mix(blank_df, queries.MIX_CONFIG).apply(blank_df).count() == 0
