"""Pipeline from raw documents to token files: quality filtering, near-deduplication, decontamination, mixing, tokenizing.

Each stage consumes the full output of the previous one. All but the last return rows of ``documents`` unchanged,
including any extra columns, regardless of their names. Texts are never truncated, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm.decontamination import drop_contaminated
from shelfrank.llm.mixing import plan_mix
from shelfrank.llm.queries import (
    MIX_CONFIG,
    read_table,
    load_word_vocabulary,
    round_trip_token_files,
)
from shelfrank.llm.repetition import drop_repetitive
from shelfrank.llm.simhash import drop_near_duplicates
from shelfrank.plans.workspace import IterationCheckpointer, materialize

# Config key for a new output directory for the token files. If unset, they are deleted when the application exits.
TOKEN_DIR_CONF_KEY = "spark.shelfrank.tokenFolder"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short or repetitive. Each row is evaluated on its text alone."""
    return drop_repetitive(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (nulls last, ties broken by text hash).

    Exact duplicate rows are removed too, and all texts without words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase an item of the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Rows that share an id are evaluated independently.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix. Each appears zero, one or two times, under the same id.

    Null is treated as a separate source, a null text has zero words, and duplicate rows are sampled equally often.
    """
    return plan_mix(docs, MIX_CONFIG).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and read back each row's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    A null or empty text yields only the end token. Duplicate rows are all written, and rows with a null id come last.
    """
    return round_trip_token_files(
        docs, load_word_vocabulary(), spark.conf.get(TOKEN_DIR_CONF_KEY, None)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each result is checkpointed to Parquet and deleted once consumed."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with checkpointer.next_step():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
