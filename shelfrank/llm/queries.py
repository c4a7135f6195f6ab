"""Entry points that run each operator on a directory of tables with the production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    lower,
    lpad,
    when,
)

from shelfrank.llm import chat, url_filter
from shelfrank.llm.decontamination import build_contamination_report
from shelfrank.llm.importance import ImportanceModel, resample
from shelfrank.llm.language_id import LanguageModel, identify_languages
from shelfrank.llm.mixing import MixConfig, plan_mix
from shelfrank.llm.repetition import measure_repetition
from shelfrank.llm.simhash import find_near_duplicates
from shelfrank.llm.token_files import read_token_files, write_token_files
from shelfrank.llm.tokenizing import Vocabulary
from shelfrank.plans.joins import broadcast_if_small
from shelfrank.plans.workspace import create_scratch_folder

URL_RULES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budgets=(1.5,), max_passes=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary(
        os.path.join(folder, "word_bpe_49k.json"), end_id=2, wordwise=True
    )


def round_trip_token_files(
    docs: DataFrame, vocabulary: Vocabulary, folder: str | None = None
) -> DataFrame:
    """Write token files and read them back as ``doc_id``, ``start``, ``n_tokens`` and the checksum ``ids_crc32``.

    If ``folder`` is not given, the files are kept in the shared scratch folder until the application ends.
    """
    folder = folder or create_scratch_folder(docs.sparkSession, "tokens").path
    write_token_files(docs, folder, vocabulary)
    tokenized_docs = read_token_files(docs.sparkSession, folder, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a blocklist of suspicious hosts if no rule matches."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.classify_urls(
        pages, rules, url_filter.find_suspicious_hosts(pages)
    )


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum, as read back from the corpus token files."""
    return round_trip_token_files(
        read_table(spark, data_dir, "documents"), load_word_vocabulary()
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting those labelled high quality, and whether it is sampled.

    Documents containing words characteristic of those labelled toxic are never sampled. The rest are sampled at a
    rate equal to the high-quality fraction of the documents that have a quality label and are not labelled toxic.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    label_filters = col("quality") == 1, col("toxic") == 1, col("toxic") == 0
    high_quality_fraction = avg(
        when(~col("toxic").eqNullSafe(1), (col("quality") == 1).cast("int"))
    )
    sample_fraction, *counts = labels.agg(
        coalesce(high_quality_fraction, lit(1.0)), *map(count_if, label_filters)
    ).first()
    high_quality_docs, toxic_docs, non_toxic_docs = (
        docs.join(
            broadcast_if_small(labels.filter(label_filter).select("doc_id"), count),
            "doc_id",
            "left_semi",
        )
        for label_filter, count in zip(label_filters, counts)
    )
    return resample(
        docs,
        ImportanceModel.fit(high_quality_docs, docs).barring(
            toxic_docs, non_toxic_docs
        ),
        sample_fraction,
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the completed turns of ``conversations`` as training text with a loss mask."""
    return chat.render_conversations(
        chat.apply_events(
            chat.turns_to_events(read_table(spark, data_dir, "conversations"))
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document quotes or paraphrases a benchmark item, along with the closest match."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``MIX_CONFIG`` samples from each document, with its source's size and target."""
    return (
        plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
        .report()
        .drop("budget")
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return measure_repetition(read_table(spark, data_dir, "documents")).drop(
        "repeat_spans"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and its connected component at a Hamming distance of at most 2."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` quarter of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "languages"
    )
