"""Reconstruct conversations from an event log and render them as training text with a loss mask.

Each event has a ``conv_id``, a target ``turn``, a sequence number ``seq``, a ``kind``, a ``role`` and a ``text``:

- ``message`` starts a message in the turn. The other kinds apply to the turn's latest message.
- ``delta`` appends a streamed chunk.
- ``edit`` replaces the text.
- ``regenerate`` discards the current response. The new one starts with the event's text, and deltas append to it.

The log is shuffled once, by conversation and *part*, a range of 256 turn numbers. A typical conversation fits in one
part, while a very long one is spread across many tasks to avoid skew.

The chat template is ``### Role: text</turn>`` plus a newline. To keep delimiters out of message text, a backslash
escapes each backslash, the slash of ``</turn>`` and each ``#`` between two others.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    floor,
    isnull,
    lag,
    length,
    lit,
    regexp_replace,
    row_number,
    shiftright,
    sort_array,
    struct,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.plans.joins import broadcast_if_small
from shelfrank.plans.ranking import collect_sorted_list
from shelfrank.plans.workspace import materialize_with_metrics

MESSAGE, REGENERATE, DELTA, EDIT = KINDS = ("message", "regenerate", "delta", "edit")

_TURNS_PER_PART = 256
_ROLE_TO_LABEL = {"system": "System", "user": "User", "assistant": "Assistant"}
_LABEL_TO_ROLE = {label: role for role, label in _ROLE_TO_LABEL.items()}
_TURN_START, _TEXT_START, _TURN_END = "### ", ": ", "</turn>\n"
_NEEDS_ESCAPE_PATTERN = r"\\|(?<=#)#(?=#)|(?<=<)/(?=turn>)"
_ESCAPED_CHAR_PATTERN = re.compile(r"\\(.)")
_TURN_PATTERN = re.compile(
    f"{_TURN_START}(.*?){_TEXT_START}(.*?){_TURN_END}", re.DOTALL
)
_DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to a log with one ``message`` event per row."""
    seq = lit(None).cast("long").alias("seq")
    kind = lit(MESSAGE).alias("kind")
    return turns_df.select("conv_id", "turn", seq, kind, "role", "text")


def apply_events(events_df: DataFrame) -> DataFrame:
    """Return the final messages: ``conv_id``, ``part``, ``turn``, ``message`` (index in turn), ``role`` and ``text``.

    Events are applied in ``seq`` order, nulls first, with ties broken by kind, role and text. Identical events with the
    same ``seq`` are deduplicated as redeliveries, but events with a null ``seq`` are all applied. Unknown kinds are
    ignored, and events before a turn's first ``message`` form a separate message. A message takes the first non-null
    role among its events. A null role or text becomes an empty string, and a null ``conv_id`` or ``turn`` is a valid key.
    """
    kind_order = array_position(lit(list(KINDS)), col("kind"))
    text = coalesce("text", lit("")).alias("text")
    event = struct("seq", kind_order.alias("kind_order"), "kind", "role", text).alias(
        "event"
    )
    log_df = (
        events_df.where(kind_order > 0)
        .select("conv_id", _part_column(), "turn", event)
        .repartition("conv_id", "part")
    )

    turn_window = Window.partitionBy("conv_id", "part", "turn").orderBy("event")
    is_new = col("event.seq").isNull() | ~col("event").eqNullSafe(
        lag("event").over(turn_window)
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counters = {
        "step": row_number().over(turn_window),
        "message": count_if(col("event.kind") == MESSAGE).over(running_window),
        "version": count_if(col("event.kind") != DELTA).over(running_window),
    }
    numbered_df = (
        log_df.withColumn("is_new", is_new).where("is_new").withColumns(counters)
    )

    message_keys = ["conv_id", "part", "turn", "message"]
    is_latest_version = col("version") == F.max("version").over(
        Window.partitionBy(*message_keys)
    )
    chunks_df = numbered_df.withColumn(
        "piece", when(is_latest_version, struct("step", "event.text"))
    )
    role = F.min(when(col("event.role").isNotNull(), struct("step", "event.role")))[
        "role"
    ]
    text = array_join(sort_array(collect_list("piece"))["text"], "")
    return chunks_df.groupBy(*message_keys).agg(
        coalesce(role, lit("")).alias("role"), text.alias("text")
    )


def render_conversations(
    messages_df: DataFrame, trained_roles: Iterable[str] = ("assistant",)
) -> DataFrame:
    """Render the output of ``apply_events`` as ``conv_id``, ``part``, ``page``, ``text`` and ``loss_spans``.

    A row holds up to 256 messages. Longer conversations span several rows, ordered by ``part`` (nulls last) and
    ``page``. Each loss span covers the escaped text of one message from ``trained_roles``, as end-exclusive code point
    offsets into the row's text. Unknown roles are URL-encoded and wrapped in brackets.
    """
    role_labels = create_map(
        *(lit(name) for pair in _ROLE_TO_LABEL.items() for name in pair)
    )
    label = coalesce(
        role_labels[col("role")], concat(lit("["), url_encode("role"), lit("]"))
    )
    position = row_number().over(
        Window.partitionBy("conv_id", "part").orderBy("turn", "message")
    )
    turns_df = messages_df.withColumns(
        {
            "place": position,
            "page": floor((position - 1) / _TURNS_PER_PART),
            "head": concat(lit(_TURN_START), label, lit(_TEXT_START)),
            "body": regexp_replace("text", _NEEDS_ESCAPE_PATTERN, r"\\$0"),
        }
    )

    page_keys = ["conv_id", "part", "page"]
    rendered_turn = concat("head", "body", lit(_TURN_END))
    turns_df = turns_df.withColumn(
        "next",
        F.sum(length(rendered_turn)).over(
            Window.partitionBy(*page_keys).orderBy("place")
        ),
    )
    end = col("next") - len(_TURN_END)
    span = struct((end - length("body")).alias("start"), end.alias("end"))
    loss_spans = sort_array(collect_list(when(col("role").isin(*trained_roles), span)))
    text = array_join(collect_sorted_list(rendered_turn, ["place"]), "")
    return turns_df.groupBy(*page_keys).agg(
        text.alias("text"), loss_spans.alias("loss_spans")
    )


def unescape(body: str) -> str:
    """Restore a message's original text by removing the escapes added during rendering."""
    return _ESCAPED_CHAR_PATTERN.sub(r"\1", body)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse rendered text into one ``(role, text)`` pair per message."""
    return [
        (_LABEL_TO_ROLE.get(label) or unquote_plus(label[1:-1]), unescape(body))
        for label, body in _TURN_PATTERN.findall(text)
    ]


def digest_conversations(rendered_df: DataFrame, turns_df: DataFrame) -> DataFrame:
    """Parse the rendered text and return one row of checksums per conversation, to verify that rendering is lossless.

    ``turns_sha256`` hashes the role and text, each followed by a newline, of all ``n_turns`` turns. ``loss_sha256``
    hashes the ``loss_chars`` unescaped characters covered by the loss mask.

    ``turns_df`` must have at least one ``conv_id`` and ``turn`` row per message, as the event log does. It identifies
    single-row conversations, which are hashed before the shuffle. Hashing is sequential, so the rows of any other
    conversation are shuffled to one task and streamed in order.
    """
    part_struct = struct(_part_column())
    split_flags_df = turns_df.groupBy(struct("conv_id").alias("key")).agg(
        (
            (F.min(part_struct) != F.max(part_struct)) | (count("*") > _TURNS_PER_PART)
        ).alias("is_split")
    )
    split_df, metrics = materialize_with_metrics(split_flags_df.where("is_split"))
    pages_df = rendered_df.withColumn("key", struct("conv_id")).join(
        broadcast_if_small(split_df, metrics["rows"]), "key", "left"
    )

    arrow_schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def digest_single_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                page and _digest_conversation(page["conv_id"], [page])
                for page in pages.to_pylist()
            ],
            pa.struct(arrow_schema),
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            digest or _digest_conversation(conv_id, (row["rest"] for row in group))
            for (conv_id, digest), group in groupby(
                rows, itemgetter("conv_id", "digest")
            )
        )
        return (
            pa.RecordBatch.from_pylist(chunk, arrow_schema)
            for chunk in batched(digests, 4096)
        )

    content = struct("conv_id", "text", "loss_spans")
    digest = arrow_udf(digest_single_pages, _DIGEST_SCHEMA)(
        when(isnull("is_split"), content)
    ).alias("digest")
    partial_df = pages_df.select(
        "conv_id", "part", "page", digest, when(col("is_split"), content).alias("rest")
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part"), "page"
    )
    return sorted_df.mapInArrow(digest_partition, _DIGEST_SCHEMA)


def _part_column() -> Column:
    return shiftright(col("turn").cast("long"), _TURNS_PER_PART.bit_length() - 1).alias(
        "part"
    )


def _digest_conversation(conv_id: int | None, pages: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for page in pages:
        counts["formatted_chars"] += len(page["text"])
        for role, text in parse_turns(page["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in page["loss_spans"]:
            text = unescape(page["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
