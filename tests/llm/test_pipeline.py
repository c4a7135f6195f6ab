"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import pytest

import corpus_pipeline
from shelfrank.llm.token_files import read_token_files
from shelfrank.plans.workspace import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns
from tests.support import settings

BENCHMARK_ITEM = generate_text(900, 40)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_output_of_previous_stage(spark, odd_docs, folder):
    injected_rows = [
        (1000, f"{generate_text(901, 30)} " * 5),
        (1001, generate_text(902, 5000)),
        (1002, f"{generate_text(902, 5000).upper()} more"),
        (1003, f"{generate_text(903, 100)} {BENCHMARK_ITEM} {generate_text(904, 100)}"),
    ]
    docs_df = odd_docs.union(
        with_conflicting_columns(
            spark.createDataFrame(
                [(*row, "aa", "a") for row in injected_rows], DOCUMENT_SCHEMA
            )
        )
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == odd_docs.dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        ids_by_stage[name] = sorted(
            (row["doc_id"] for row in docs_df.select("doc_id").collect()), key=str
        )

    clean_ids = [*range(21, 82, 3), 500, 501, 501, None, 2**63 - 1, 1001]
    assert ids_by_stage["quality_rules"] == sorted(
        [*clean_ids, 1003, 1002, 500, 502, None], key=str
    )
    assert ids_by_stage["near_dedup"] == sorted([*clean_ids, 1003], key=str)
    assert ids_by_stage["decontamination"] == sorted(clean_ids, key=str)
    assert set(ids_by_stage["source_mix"]) <= set(clean_ids) and len(clean_ids) < len(
        ids_by_stage["source_mix"]
    ) <= 2 * len(clean_ids)
    assert ids_by_stage["token_output"] == ids_by_stage["source_mix"]


def test_empty_corpus_writes_empty_token_files_to_configured_dir(
    spark, no_docs, folder
):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    with settings(spark, {corpus_pipeline.TOKEN_DIR_CONF_KEY: f"{folder}/tokens"}):
        result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result_df.count() == read_token_files(spark, f"{folder}/tokens").count() == 0
