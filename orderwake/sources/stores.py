"""Idempotent Parquet sinks for ``foreachBatch``: append-only logs and a keyed table.

Each write creates one subfolder (a *part*) named after its micro-batch, and is skipped if that part already
exists. Parts are written to a hidden staging folder and then renamed, so readers never see a partial write.
Like Spark's own checkpoints, this requires storage with atomic renames. Batches that add no rows leave no files
behind, so that idle jobs don't keep triggering each other.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from orderwake.operators.joins import prefilter_by_keys
from orderwake.operators.latest import latest_by_key
from orderwake.schemas import BOOLEAN, LONG, TIMESTAMP, schema
from orderwake.session import cached
from orderwake.sources.files import Folder
from orderwake.sources.tables import empty_table, read_folder, stream_folder

COMPACTION_THRESHOLD = 30
MIN_PART_COST = 32 * 2**20
MAX_EMPTY_PART_BYTES = 8 * 2**10

_DELETED = "_deleted"
_VERSION = "_version"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_ABOVE = "above-"


class _PartStore:
    """A Parquet folder that is appended to one subfolder at a time, using the given writer ``options``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = options or {}
        self.path = str(path).rstrip("/")
        self.schema = columns
        self._folder = Folder(spark, self.path)

    def _add_part(
        self,
        name: str,
        df: DataFrame,
        file_schema: StructType,
        even_if_empty: bool = False,
    ) -> bool:
        """Write ``df`` to the path ``name``, whose top-level folder must be new, and return whether it was added."""
        (part, _, subpath), staging_dir = (
            name.partition("/"),
            f"_writing-{uuid.uuid4().hex}",
        )
        try:
            df.select(file_schema.names).to(file_schema).write.options(
                **self.options
            ).parquet(f"{self.path}/{staging_dir}/{subpath}")
            if not (even_if_empty or self._has_rows(staging_dir, file_schema)):
                return False
            self._folder.rename(staging_dir, part)
            return True
        finally:
            self._folder.remove(staging_dir)

    def _has_rows(self, name: str, file_schema: StructType) -> bool:
        if self._folder.size(name) > MAX_EMPTY_PART_BYTES:
            return True
        files = [
            f"{self.path}/{name}/{entry}"
            for entry in Folder(self.spark, f"{self.path}/{name}").visible_names()
        ]
        return not self.spark.read.schema(file_schema).parquet(*files).isEmpty()


class AppendLog(_PartStore):
    """An append-only log stored as plain Parquet. Supports concurrent writers."""

    def append(self, df: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Append ``df`` unless ``batch_id`` is already committed, and return the batch's stored rows."""
        name = batch_id or uuid.uuid4().hex
        if self._folder.exists(name):
            _force_evaluation(df)
        elif not self._add_part(name, df, self.schema):
            return empty_table(self.spark, self.schema)
        return read_folder(self.spark, f"{self.path}/{name}", self.schema)

    def exists(self) -> bool:
        """Return whether the log folder exists."""
        return self._folder.exists()

    def read(self) -> DataFrame:
        """Read all rows committed so far."""
        if not self.exists():
            return empty_table(self.spark, self.schema)
        return read_folder(self.spark, self.path, self.schema)

    def create(self) -> None:
        """Create the folder if it is missing, so that a stream can start before the first write."""
        self._folder.create()

    def stream(self, paced: bool = True) -> DataFrame:
        """Read the log as a stream, starting from the earliest rows."""
        return stream_folder(self.spark, self.path, self.schema, paced)


class SequencedLog(AppendLog):
    """A log whose ``seq`` is unique and increases in write order like a broker offset, even with concurrent writers.

    Writes use optimistic concurrency: each batch is offset by the log's maximum ``seq``, and its subfolder is named
    after that maximum. If two jobs start from the same value, only one can commit; the other renumbers and retries.
    """

    def __init__(self, spark: SparkSession, path: str, columns: StructType):
        super().__init__(spark, path, columns)
        self._measured: set[str] = set()
        self._part_of: dict[str, str] = {}
        self._highest = 0
        self._measuring = threading.Lock()

    def publish(self, df: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Append ``df`` unless ``batch_id`` is already committed, and return the batch's stored rows.

        Input ``seq`` values must be unique and positive, e.g. from ``reassign_seq``. The same offset is added to each.
        """
        max_seq = self._catch_up()
        batch_id = batch_id or uuid.uuid4().hex
        if batch_id in self._part_of:
            _force_evaluation(df)
            return read_folder(
                self.spark, f"{self.path}/{self._part_of[batch_id]}", self.schema
            )
        while True:
            name = f"{_ABOVE}{max_seq:019d}/{batch_id}"
            try:
                if not self._add_part(
                    name, df.withColumn("seq", col("seq") + max_seq), self.schema
                ):
                    return empty_table(self.spark, self.schema)
                return read_folder(self.spark, f"{self.path}/{name}", self.schema)
            except FileExistsError:
                previous_max_seq, max_seq = max_seq, self._catch_up()
                if max_seq == previous_max_seq:
                    raise

    def _catch_up(self) -> int:
        """Index the batches committed since the last call and return the current maximum ``seq``."""
        with self._measuring:
            new_paths = {
                name: f"{self.path}/{name}"
                for name in set(self._folder.visible_names()) - self._measured
            }
            if new_paths:
                new_df = self.spark.read.schema(self.schema).parquet(
                    *new_paths.values(), recursiveFileLookup=True
                )
                self._highest = max(
                    self._highest, new_df.agg(F.max("seq")).first()[0] or 0
                )
            for name, path in new_paths.items():
                self._measured.add(name)
                if name.startswith(_ABOVE):
                    self._part_of |= dict.fromkeys(
                        Folder(self.spark, path).visible_names(), name
                    )
            return self._highest


class KeyedTable(_PartStore):
    """A single-writer table with one row per key, providing ``MERGE`` semantics on plain Parquet.

    An upsert writes only the changed rows, which are merged with the latest snapshot on read. Every ``compact_after``
    upserts, the table is compacted into a new snapshot if the changes cost at least as much to read as the old one.
    Parts written by this instance are deleted once two snapshots supersede them; parts from earlier runs are retained.

    Reads accept a batch ID in ``before`` and return the table as it was just before that batch first ran.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        keys: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, path, columns)
        self.keys = list(keys)
        self._layout = schema(columns, **{_DELETED: BOOLEAN}).add(
            _VERSION, LONG, metadata={"keys": self.keys}
        )
        self._compact_after = compact_after
        self._own_parts: list[str] = []

    @staticmethod
    def load(spark: SparkSession, path: str) -> KeyedTable:
        """Open the existing table at ``path``, inferring its columns and keys from its files."""
        parts = _list_parts(Folder(spark, path))
        if not parts:
            raise FileNotFoundError(f"no keyed table has been written to {path}")
        *columns, _, version_field = spark.read.parquet(f"{path}/{parts[-1]}").schema
        return KeyedTable(
            spark, path, StructType(columns), version_field.metadata["keys"]
        )

    def exists(self, before: str | None = None) -> bool:
        """Return whether any part has been written, including an empty snapshot."""
        return bool(self._parts(before))

    def read(self, before: str | None = None) -> DataFrame:
        """Read all rows by merging the latest snapshot with subsequent changes."""
        parts = _parts_from_last_snapshot(self._parts(before))
        df = self._scan(parts[:1])
        if parts[1:]:
            changes_df = self._scan(parts[1:])
            join_condition = [df[key].eqNullSafe(changes_df[key]) for key in self.keys]
            df = df.join(changes_df, join_condition, "anti").unionByName(
                latest_by_key(changes_df, self.keys, [_VERSION])
            )
        return self._visible(df)

    def versions(self, before: str | None = None) -> DataFrame:
        """Read all rows, including some superseded versions. Nothing is merged, so filters can skip whole files."""
        return self._visible(self._scan(_parts_from_last_snapshot(self._parts(before))))

    def rows_for(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Look up the rows for the distinct keys in ``keys_df``, which is read several times and should be cached.

        The table is filtered during the scan, so only matching rows are shuffled. If the first key is a timestamp,
        files that hold only earlier timestamps are skipped.
        """
        parts = _parts_from_last_snapshot(self._parts(before))
        df = self._scan(parts)
        if parts:
            if self.schema[self.keys[0]].dataType == TIMESTAMP:
                df = df.where(
                    col(self.keys[0]) >= keys_df.agg(F.min(self.keys[0])).scalar()
                )
            matched_df = prefilter_by_keys(df, keys_df, self.keys).join(
                keys_df, self.keys, "semi"
            )
            df = latest_by_key(matched_df, self.keys, [_VERSION])
        return self._visible(df)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: str | None = None,
        delete: Column | None = None,
    ) -> DataFrame:
        """Join each change to its existing row (struct ``stored``, null if absent), apply ``merge_fn`` and upsert."""
        if not self.exists(batch_id):
            return self.upsert(
                merge_fn(changes_df.withColumn("stored", lit(None).cast(self.schema))),
                batch_id,
                delete,
            )
        with cached(changes_df):
            stored_df = self.rows_for(changes_df, batch_id).select(
                *self.keys, struct(*self.schema.names).alias("stored")
            )
            return self.upsert(
                merge_fn(changes_df.join(stored_df, self.keys, "left")),
                batch_id,
                delete,
            )

    def add(
        self,
        increments_df: DataFrame,
        batch_id: str | None = None,
        delete: Column | None = None,
    ) -> DataFrame:
        """Merge ``increments_df`` by adding each non-key column to its stored value."""
        value_cols = [name for name in self.schema.names if name not in self.keys]
        sums = {
            name: col(name) + coalesce(col("stored")[name], lit(0))
            for name in value_cols
        }
        return self.merge(
            increments_df, lambda df: df.withColumns(sums), batch_id, delete
        )

    def upsert(
        self, df: DataFrame, batch_id: str | None = None, delete: Column | None = None
    ) -> DataFrame:
        """Upsert ``df``, which must have unique keys. Rows matching ``delete`` delete their key instead.

        Returns the batch's stored rows, including any tombstones.
        """
        is_deleted = lit(False) if delete is None else delete.eqNullSafe(True)
        if not self.exists():
            df = df.where(~is_deleted)
        elif self._needs_snapshot():
            self.replace(self.read())
        return self._write(_CHANGES, df, batch_id, is_deleted)

    def replace(self, df: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self._write(_SNAPSHOT, df, batch_id, lit(False))

    def clear(self) -> None:
        """Delete all rows and keep the schema, creating the table if it is missing."""
        self.replace(empty_table(self.spark, self.schema))

    def _needs_snapshot(self) -> bool:
        parts = _parts_from_last_snapshot(self._parts())
        if len(parts) < 2 or len(parts) % self._compact_after:
            return False
        sizes = [self._folder.size(part) for part in parts]
        return sum(max(size, MIN_PART_COST) for size in sizes[1:]) >= sizes[0]

    def _write(
        self, part_type: str, df: DataFrame, batch_id: str | None, is_deleted: Column
    ) -> DataFrame:
        parts = self._parts()
        if committed_parts := [
            part for part in parts if _is_from_batch(part, batch_id)
        ]:
            _force_evaluation(df)
            return self._scan(committed_parts).select(self.schema.names)

        version = int(parts[-1].partition(".")[0]) + 1 if parts else 1
        name = f"{version:012d}.{part_type}.{batch_id or uuid.uuid4().hex}"
        versioned_df = df.withColumns({_DELETED: is_deleted, _VERSION: lit(version)})
        new_parts = (
            [name]
            if self._add_part(
                name, versioned_df, self._layout, even_if_empty=part_type == _SNAPSHOT
            )
            else []
        )
        self._own_parts += new_parts
        if part_type == _SNAPSHOT and parts:
            self._remove_own_parts_before(_parts_from_last_snapshot(parts)[0])
        return self._scan(new_parts).select(self.schema.names)

    def _remove_own_parts_before(self, part: str) -> None:
        while self._own_parts[0] < part:
            self._folder.remove(self._own_parts.pop(0))

    def _parts(self, before: str | None = None) -> list[str]:
        return list(
            takewhile(
                lambda part: not _is_from_batch(part, before), _list_parts(self._folder)
            )
        )

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return empty_table(self.spark, self._layout)
        return self.spark.read.schema(self._layout).parquet(
            *[f"{self.path}/{part}" for part in parts]
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.where(~col(_DELETED)).select(self.schema.names)


@dataclass(frozen=True)
class TableSpec:
    """The key and value schemas of a keyed table."""

    keys: StructType
    values: StructType

    def at(self, spark: SparkSession, path: str) -> KeyedTable:
        """Open the keyed table at ``path`` using this spec."""
        return KeyedTable(spark, path, schema(self.keys, self.values), self.keys.names)


def _force_evaluation(df: DataFrame) -> None:
    """Evaluate a replayed batch with a no-op write: stateful operators commit only when their output is consumed."""
    df.write.format("noop").mode("append").save()


def _list_parts(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name[0].isdigit()]


def _is_from_batch(part: str, batch_id: str | None) -> bool:
    return batch_id is not None and part.endswith(f".{batch_id}")


def _parts_from_last_snapshot(parts: list[str]) -> list[str]:
    return parts[
        max(
            (index for index, part in enumerate(parts) if f".{_SNAPSHOT}." in part),
            default=0,
        ) :
    ]
