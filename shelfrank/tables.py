"""Schemas and keys of every table that the jobs read or write."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, key and sort order.

    A table with a ``key`` supports upserts. On a key conflict, the row with the greater ``order`` values is kept,
    and ties go to the last write. Each file is sorted by the key, or by ``sorted_by`` if there is none, so that
    point lookups can skip most of the data.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType.fromDDL(self.columns)

    def named(self, name: str) -> "TableSpec":
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)

    def bind(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns, upcasting narrower numeric types. Raise ``SchemaError`` on other mismatches."""
        actual_types = {field.name: field.dataType for field in rows.schema}
        selected, errors = [], []
        for field in self.schema:
            name = field.name
            expected_type = field.dataType.simpleString()
            if name not in actual_types:
                errors.append(f"column {name} is missing")
            elif not _is_compatible_type(actual_types[name], field.dataType):
                errors.append(
                    f"column {name} is {actual_types[name].simpleString()} and not {expected_type}"
                )
            else:
                selected.append(
                    name
                    if actual_types[name].simpleString() == expected_type
                    else col(name).cast(expected_type)
                )
        if errors:
            raise SchemaError(f"table {self.name}: {'; '.join(errors)}")
        return rows.select(*selected)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        return actual.names == expected.names and all(
            _is_compatible_type(a.dataType, b.dataType)
            for a, b in zip(actual, expected)
        )
    return actual == expected or isinstance(
        actual, _NARROWER_TYPES.get(type(expected), ())
    )


_NARROWER_TYPES = {
    LongType: (ByteType, ShortType, IntegerType),
    DoubleType: (FloatType,),
}

_LINE_COLUMNS = "line_id bigint, file_name string, line_text string"
_FILE_COLUMNS = "source_name string, file_path string, file_name string"
_PRODUCT_COLUMNS = "product_id bigint, product_name string, image_url string, categories string, tags string"
_RATING_COLUMNS = "user_id bigint, product_id bigint, rating double, rated_at bigint"
RECS_TYPE = "array<struct<product_id: bigint, score: double>>"
USER_PRODUCT_KEY = ("user_id", "product_id")

# Raw batch and streaming inputs.
PRODUCT_LINES = TableSpec("product_lines", _LINE_COLUMNS)
RATING_LINES = TableSpec("rating_lines", _LINE_COLUMNS)
LEGACY_RATING_LINES = TableSpec("legacy_rating_lines", _LINE_COLUMNS)
RATING_MESSAGES = TableSpec(
    "rating_messages", "message_id bigint, received_at timestamp, payload string"
)
RECENT_LISTS = TableSpec("recent_lists", "list_key string, entries array<string>")

# The product catalog and rating history, including duplicates, and their versions deduplicated by key.
PRODUCTS = TableSpec("products", f"listing_id bigint, {_PRODUCT_COLUMNS}")
RATINGS = TableSpec("ratings", f"rating_id bigint, {_RATING_COLUMNS}")
LEGACY_RATINGS = RATINGS.named("legacy_ratings")
CLEAN_RATINGS = RATINGS.named("clean_ratings")
LATEST_RATINGS = TableSpec(
    "latest_ratings",
    "user_id bigint, product_id bigint, rating_id bigint, rating double, rated_at bigint, n_versions bigint",
)
CURRENT_PRODUCTS = TableSpec("current_products", _PRODUCT_COLUMNS, key=("product_id",))
CURRENT_RATINGS = TableSpec(
    "current_ratings",
    f"{_RATING_COLUMNS}, message_id bigint, is_delivered boolean",  # distinguishes merged files from streamed messages
    key=USER_PRODUCT_KEY,
    order=("rated_at", "message_id"),
)
# Maps each batch-loaded table to the keyed table that holds the rows merged and streamed since the load.
UPSERT_TARGETS = {PRODUCTS: CURRENT_PRODUCTS, RATINGS: CURRENT_RATINGS}
RATING_TABLES = (
    RATINGS,
    LEGACY_RATINGS,
    CLEAN_RATINGS,
    LATEST_RATINGS,
    CURRENT_RATINGS,
)

# Quarantined records and data quality reports.
REJECTED_LINES = TableSpec(
    "rejected_lines",
    f"{_FILE_COLUMNS}, line_id bigint, reason string, line_text string",
    key=("source_name", "file_path", "line_id"),
)
REJECTED_PRODUCT_LINES = REJECTED_LINES.named("rejected_product_lines")
REJECTED_RATING_LINES = REJECTED_LINES.named("rejected_rating_lines")
REJECTED_LEGACY_LINES = REJECTED_LINES.named("rejected_legacy_rating_lines")
REJECTED_MESSAGES = TableSpec(
    "rejected_messages", f"{RATING_MESSAGES.columns}, reason string"
)
REJECTED_RECENTS = TableSpec(
    "rejected_recents", "list_key string, list_pos int, reason string, entry string"
)
LOAD_REPORT = TableSpec(
    "load_report",
    f"{_FILE_COLUMNS}, n_lines bigint, n_blank bigint, n_rejected bigint, n_loaded bigint",
)
FILE_VERDICTS = TableSpec(
    "file_verdicts",
    f"{_FILE_COLUMNS}, n_lines bigint, n_bad bigint, first_bad_line_id bigint, accepted boolean",
)
RATING_FINDINGS = TableSpec("rating_findings", "rating_id bigint, problem string")
PURGED_ACCOUNTS = TableSpec(
    "purged_accounts", "run string, user_id bigint, n_ratings bigint"
)
PURGE_REPORT = TableSpec(
    "purge_report", "product_id bigint, n_removed bigint, avg_before double"
)

# Statistics.
PRODUCT_COUNTS = TableSpec("product_counts", "product_id bigint, n_ratings bigint")
MONTHLY_COUNTS = TableSpec(
    "monthly_counts", "product_id bigint, yearmonth string, n_ratings bigint"
)
WEEK_YEAR_COUNTS = MONTHLY_COUNTS.named("week_year_counts")
PRODUCT_MEANS = TableSpec("product_means", "product_id bigint, avg_rating double")
SCOREBOARD = TableSpec(
    "scoreboard",
    "product_id bigint, product_name string, n_ratings bigint, n_users bigint, avg_rating double",
)
MONTHLY_TOTALS = TableSpec(
    "monthly_totals",
    "product_id bigint, yearmonth string, n_ratings bigint, n_added bigint, rating_sum double",
    key=("product_id", "yearmonth"),
)
STATISTICS_IN_FORCE = TableSpec(
    "statistics_in_force",
    "product_id bigint, total_count bigint, avg_rating double, months array<struct<yearmonth: string, "
    "month_count: bigint, n_delivered: bigint, n_streamed: bigint, rating_sum: double>>",
    key=("product_id",),
)
APPLIED_FILES = TableSpec("applied_files", "file_path string")
REACH_SKETCHES = TableSpec(
    "reach_sketches",
    "product_id bigint, yearmonth string, raters binary",
    key=("product_id", "yearmonth"),
)
USER_PROFILES = TableSpec(
    "user_profiles",
    "user_id bigint, rated_products array<bigint>, n_ratings bigint, n_liked bigint, n_disliked bigint, "
    "avg_rating double",
    key=("user_id",),
)

# Models. User factors, product factors and parameters share one table so that they are published atomically.
USER_FACTORS = TableSpec(
    "user_factors", "user_id bigint, features array<double>", key=("user_id",)
)
PRODUCT_FACTORS = TableSpec(
    "product_factors", "product_id bigint, features array<double>", key=("product_id",)
)
FACTOR_MODEL = TableSpec(
    "factor_model",
    "kind string, owner_id bigint, n_ratings bigint, features array<double>, "
    "rank int, iterations int, regularization double, seed bigint, n_messages bigint, last_message_id bigint",
    key=("kind", "owner_id"),
)
TRAINING_PROGRESS = TableSpec(
    "training_progress",
    "product_id bigint, n_ratings bigint, features array<double>, squared_error double",
)
HOLDOUT_PREDICTIONS = TableSpec(
    "holdout_predictions",
    "rating_id bigint, user_id bigint, product_id bigint, rating double, is_cold boolean, prediction double",
)
HOLDOUT_REPORT = TableSpec(
    "holdout_report", "n_held_out bigint, cold_share double, mae double, rmse double"
)

# Recommendation lists.
USER_RECS = TableSpec("user_recs", f"user_id bigint, recs {RECS_TYPE}")
PRODUCT_NEIGHBORS = TableSpec(
    "product_neighbors", f"product_id bigint, recs {RECS_TYPE}", key=("product_id",)
)
NEIGHBOR_EDGES = TableSpec(
    "neighbor_edges",
    "product_id bigint, similar_id bigint, score double, list_rank int",
)
RECENT_RATINGS = TableSpec(
    "recent_ratings", "user_id bigint, list_pos int, product_id bigint, rating double"
)
SHOP_LISTS = TableSpec(
    "shop_lists",
    "user_id bigint, product_id bigint, list_rank int, origin string, score double, product_name string, "
    "image_url string",
)
HIT_TRIALS = TableSpec(
    "hit_trials", "user_id bigint, hidden_product_id bigint, list_size int, hit boolean"
)
HIT_RATE = TableSpec("hit_rate", "n_users bigint, n_hits bigint, hit_rate double")

# Tables maintained by the streaming jobs.
LIVE_RECS = TableSpec(
    "live_recs",
    f"user_id bigint, message_id bigint, recs {RECS_TYPE}",
    key=("user_id",),
    order=("message_id",),
)
LEARNED_RECS = TableSpec("learned_recs", LIVE_RECS.columns, key=("user_id",))
LIVE_CANDIDATES = TableSpec(
    "live_candidates",
    f"user_id bigint, message_id bigint, matrix_version int, recs {RECS_TYPE}, "
    "product_id bigint, received_at timestamp",  # from the message, in case a matrix is published retroactively
    key=("user_id",),
    order=("message_id",),
)
SERVED_MATRIX = TableSpec(
    "served_matrix",
    "product_id bigint, similar_ids array<bigint>, similarities array<double>",
    sorted_by=("product_id",),
)
MATRIX_SCHEDULE = TableSpec(
    "matrix_schedule",
    "matrix_version int, valid_from bigint, table_version int, n_entries bigint, longest int",
)
FRESH_RECENTS = TableSpec(
    "fresh_recents",
    "user_id bigint, recents array<struct<message_id: bigint, product_id: bigint, rating: double>>",
    key=("user_id",),
)
LIVE_RECENTS = TableSpec(
    "live_recents",
    "user_id bigint, recents array<struct<rated_at: bigint, message_id: bigint, product_id: bigint, rating: double>>",
    key=("user_id",),
)
RATING_LOG = TableSpec("rating_log", f"message_id bigint, {_RATING_COLUMNS}")
TRAINING_LOG = RATING_LOG.named("training_log")
STREAMED_PAIRS = TableSpec(
    "streamed_pairs", "user_id bigint, product_id bigint", sorted_by=USER_PRODUCT_KEY
)
SERVED_PAIRS = STREAMED_PAIRS.named("served_pairs")
DISTINCT_RATINGS = TableSpec("distinct_ratings", _RATING_COLUMNS)
ENRICHED_RATINGS = TableSpec(
    "enriched_ratings",
    "message_id bigint, user_id bigint, product_id bigint, rating double, product_name string, "
    "rated_before boolean, prediction double",
)
HISTORY_TOTALS = TableSpec(
    "history_totals",
    "product_id bigint, n_ratings bigint, n_finite bigint, rating_sum double",
)
LIVE_STATISTICS = TableSpec(
    "live_statistics",
    "product_id bigint, n_ratings bigint, n_streamed bigint, avg_rating double",
    key=("product_id",),
)
HOURLY_TOP = TableSpec(
    "hourly_top",
    "hour_start bigint, entries array<struct<product_id: bigint, n_ratings: bigint, avg_rating: double>>",
    key=("hour_start",),
)
LIVE_USER_VECTORS = TableSpec(
    "live_user_vectors",
    "user_id bigint, n_ratings bigint, features array<double>, moments array<double>",
    key=("user_id",),
)

SPECS_BY_NAME = {
    spec.name: spec for spec in list(globals().values()) if isinstance(spec, TableSpec)
}
