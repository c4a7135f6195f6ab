"""Versioned Parquet tables with atomic overwrite, append and upsert.

Each write goes to a new directory (a part), then commits a numbered manifest listing the parts that make up the
table. A failed write leaves the table unchanged. Data is never modified in place or deleted, so previously read
DataFrames stay valid. Each table supports one writer at a time.
"""

import bisect
import json
import re
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from shelfrank.plans.joins import semi_join_null_safe, anti_join_null_safe
from shelfrank.plans.ranking import get_latest_rows
from shelfrank.plans.workspace import materialize
from shelfrank.sources.folders import Folder
from shelfrank.tables import UPSERT_TARGETS, TableSpec

_VERSION = "_version"
# Compact this many parts with equal write counts into one, to keep the part count of streaming tables low.
_COMBINE_AT = 16


@dataclass(frozen=True)
class SourceOffset:
    """The offset of a write within its ``source``, such as a stream name and micro-batch ID."""

    source: str
    number: int


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    parts: dict[str, int] = field(
        default_factory=dict
    )  # part directory -> write count, oldest first
    positions: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned table. Version numbers start at 1.

    Passing a ``SourceOffset`` makes a write idempotent: it is skipped if the table has already reached that offset.
    """

    def __init__(self, folder: Folder, spec: TableSpec) -> None:
        self.spark = folder.spark
        self.spec = spec
        self._folder = folder
        self._manifests = folder / "_versions"

    @property
    def version(self) -> int:
        """The latest version, or 0 before the first write. Uses binary search, as streams create many versions."""

        def is_missing(version: int) -> bool:
            return not (self._manifests / _manifest_name(version)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def position_in(self, source: str) -> int | None:
        """Return the last committed offset for ``source``, if any."""
        return self._manifest().positions.get(source)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest). A table that was never written is empty."""
        return self._rows(list(self._manifest(version).parts)).drop(_VERSION)

    def read_keys(
        self, key_filter: Callable[[DataFrame], DataFrame], *versions: int
    ) -> list[DataFrame]:
        """Read a subset of keys as of several versions with the same base part. ``key_filter`` must filter by key only.

        The base part is scanned once for all versions, and only the filtered rows are deduplicated.
        """
        parts_per_version = [
            list(self._manifest(version).parts) for version in versions
        ]
        if not self.spec.key or any(
            parts[:1] != parts_per_version[0][:1] for parts in parts_per_version
        ):
            raise ValueError(
                f"table {self.spec.name} has no key, or its versions {versions} have different bases"
            )
        base_df = materialize(key_filter(self._scan(parts_per_version[0][:1])))
        candidate_dfs = (
            (
                base_df.unionByName(key_filter(self._scan(parts[1:])))
                if parts[1:]
                else base_df
            )
            for parts in parts_per_version
        )
        return [
            get_latest_rows(df, self.spec.key, [*self.spec.order, _VERSION]).drop(
                _VERSION
            )
            for df in candidate_dfs
        ]

    def base_of(self, version: int | None = None) -> str | None:
        """Return the name of a version's base (oldest) part, which changes only on overwrite or compaction."""
        return next(iter(self._manifest(version).parts), None)

    def written_after(self, version: int) -> DataFrame:
        """Return rows appended or upserted after ``version``, including superseded ones. Requires the same base part."""
        return (
            self._scan(list(self._manifest().parts)[1:])
            .filter(col(_VERSION) > version)
            .drop(_VERSION)
        )

    def overwrite(
        self, rows: DataFrame, position: SourceOffset | None = None
    ) -> DataFrame:
        """Replace all rows and return the stored result."""
        self._write(rows, position, keep_rows=False)
        return self.read()

    def append(self, rows: DataFrame, position: SourceOffset | None = None) -> None:
        """Append rows to an unkeyed table."""
        if self.spec.key:
            raise ValueError(f"table {self.spec.name} has a key: use upsert")
        self._write(rows, position, keep_rows=True)

    def upsert(self, rows: DataFrame, position: SourceOffset | None = None) -> None:
        """Upsert ``rows``, which must be unique by key. Only these rows are written; they are merged on read."""
        if not self.spec.key:
            raise ValueError(f"table {self.spec.name} has no key: use append")
        self._write(rows, position, keep_rows=True)

    def compact(self) -> None:
        """Rewrite the table as a single part, so that reads have nothing to merge."""
        manifest = self._manifest()
        if len(manifest.parts) > 1:
            self._commit(
                _Manifest(
                    manifest.version + 1,
                    self._combined(manifest.parts),
                    manifest.positions,
                )
            )

    def superseded(self) -> list[str]:
        """List part paths the latest version does not reference, for a retention job to delete while no job writes."""
        unreferenced = set(self._folder.names()) - set(self._manifest().parts)
        return sorted(
            (self._folder / name).path
            for name in unreferenced
            if name.startswith("part-")
        )

    def _write(
        self, rows: DataFrame, position: SourceOffset | None, keep_rows: bool
    ) -> None:
        manifest = self._manifest()
        version = manifest.version + 1
        offsets = dict(manifest.positions)
        if position:
            if offsets.get(position.source, -1) >= position.number:
                return
            offsets[position.source] = position.number
        new_part = self._new_part(
            self.spec.bind(rows).withColumn(_VERSION, lit(version).cast("bigint"))
        )
        retained_parts = self._with_fewer_folders(manifest.parts) if keep_rows else {}
        self._commit(_Manifest(version, {**retained_parts, new_part: 1}, offsets))

    def _with_fewer_folders(self, parts: dict[str, int]) -> dict[str, int]:
        """Apply tiered compaction. The base part may hold the full history, so rewrite it only after thousands of upserts."""
        entries = list(parts.items())
        if (
            self.spec.key
            and sum(write_count for _, write_count in entries[1:]) >= _COMBINE_AT**3
        ):
            return self._combined(parts)
        older_parts = dict(entries[:-_COMBINE_AT])
        recent_parts = dict(entries[-_COMBINE_AT:])
        if not older_parts or len(set(recent_parts.values())) > 1:
            return parts
        return self._with_fewer_folders({**older_parts, **self._combined(recent_parts)})

    def _combined(self, parts: dict[str, int]) -> dict[str, int]:
        return {self._new_part(self._rows(list(parts))): sum(parts.values())}

    def _new_part(self, rows: DataFrame) -> str:
        name = f"part-{uuid.uuid4().hex}"
        sort_cols = self.spec.key or self.spec.sorted_by
        (self._folder / name).add_parquet(
            rows.sortWithinPartitions(*sort_cols) if sort_cols else rows, compact=True
        )
        return name

    def _rows(self, parts: list[str]) -> DataFrame:
        """Merge parts on read. The base part is usually by far the largest and is not shuffled if the deltas are small."""
        key_cols = self.spec.key
        order_cols = self.spec.order
        if not key_cols or len(parts) < 2:
            return self._scan(parts)
        base_df = self._scan(parts[:1])
        delta_df = self._scan(parts[1:])
        candidates_df = (
            delta_df.union(semi_join_null_safe(base_df, delta_df, key_cols))
            if order_cols
            else delta_df
        )
        return anti_join_null_safe(base_df, delta_df, key_cols).union(
            get_latest_rows(candidates_df, key_cols, [*order_cols, _VERSION])
        )

    def _scan(self, parts: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.spec.columns}, {_VERSION} bigint")
        return reader.parquet(*((self._folder / name).path for name in parts))

    def _manifest(self, version: int | None = None) -> _Manifest:
        latest_version = self.version
        version = latest_version if version is None else version
        if not 0 <= version <= latest_version:
            raise LookupError(f"table {self.spec.name} has no version {version}")
        return (
            _Manifest(**json.loads(self._manifests.read_text(_manifest_name(version))))
            if version
            else _Manifest()
        )

    def _commit(self, manifest: _Manifest) -> None:
        self._manifests.create_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )


class Store:
    """A directory of tables. Reads of missing tables fall back to the read-only ``inputs`` directory."""

    def __init__(
        self, spark: SparkSession, root: str, inputs: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self._readable = [self.folder, *([Folder(spark, inputs)] if inputs else [])]

    def table(self, spec: TableSpec) -> Table:
        """Return this store's table for ``spec``, whether or not it has been written yet."""
        return Table(self.folder / _validate_name(spec.name), spec)

    def own_copy(self, spec: TableSpec) -> Table:
        """Like ``table``, but initialize the table from the inputs on first use."""
        table = self.table(spec)
        if not table.version:
            table.overwrite(self.read(spec))
        return table

    def has(self, spec: TableSpec) -> bool:
        """Return whether ``read`` would find the table."""
        return self._locate(spec) is not None

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a versioned table, or a plain ``<name>.parquet`` export after validating its schema."""
        source = self._require(spec)
        return (
            source.read()
            if isinstance(source, Table)
            else spec.bind(self.spark.read.parquet(source.path))
        )

    def merged_form(self, spec: TableSpec) -> Table | None:
        """Return the upsert target for the catalog or ratings, if it has been populated since their last load."""
        for folder in self._readable if spec in UPSERT_TARGETS else ():
            merged_table = Table(
                folder / UPSERT_TARGETS[spec].name, UPSERT_TARGETS[spec]
            )
            source_version = Table(folder / spec.name, spec).version
            if (
                merged_table.version
                and (merged_table.position_in(spec.name) or 0) >= source_version
            ):
                return merged_table
            if source_version:
                break
        return None

    def in_force(self, spec: TableSpec) -> DataFrame:
        """Like ``read``, but include all batch and streaming upserts to the catalog and ratings.

        Merged results have one row per key, and use a hash of the key as a surrogate row ID.
        """
        merged_table = self.merged_form(spec)
        if merged_table is None:
            return self.read(spec)
        return spec.bind(
            merged_table.read().withColumn(
                spec.schema.names[0], xxhash64(*merged_table.spec.key)
            )
        )

    def stamp(self, spec: TableSpec) -> tuple[int, int]:
        """Return a fingerprint that changes whenever the result of ``read`` changes."""
        source = self._require(spec)
        return self.table(spec).version, (
            source.version if isinstance(source, Table) else source.modified_at()
        )

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless ``step`` has already completed in this store."""
        marker_dir = self.folder / "_finished"
        if not (marker_dir / _validate_name(step)).exists():
            action()
            marker_dir.create_text(step)

    def _locate(self, spec: TableSpec) -> Table | Folder | None:
        for folder in self._readable:
            table = Table(folder / spec.name, spec)
            export = folder / f"{spec.name}.parquet"
            if table.version:
                return table
            if export.exists():
                return export
        return None

    def _require(self, spec: TableSpec) -> Table | Folder:
        source = self._locate(spec)
        if source is None:
            raise FileNotFoundError(
                f"no table {spec.name} in {' or '.join(f.path for f in self._readable)}"
            )
        return source


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[\w-]+", name, re.ASCII):
        raise ValueError(
            f"only letters, digits, '_' and '-' may name a table or a step: {name!r}"
        )
    return name
