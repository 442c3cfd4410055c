"""Versioned Parquet tables with atomic commits.

Plain Parquet has no MERGE and can't be overwritten while it is being read. Each write therefore
goes to a new folder, a *segment*, which becomes visible once a small JSON commit record lists it.
Upserts are merge-on-read: they write only the changed rows, which supersede earlier rows with the
same key. All segments of a large keyed table share the same bucketing, so neither reads nor merges
shuffle the stored data.

A commit record also stores *marks*, which track the writer's progress through its input. Data and
marks are committed atomically, so every job can safely be interrupted and rerun. A table supports
one writer at a time: of two concurrent writes, the second fails without changing the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.model import Columns, to_ddl
from tillwater.operators.conform import conform_to_schema
from tillwater.operators.joins import filter_by_values
from tillwater.operators.versions import get_rows_to_insert
from tillwater.runtime import (
    fits_broadcast_threshold,
    get_shuffle_partitions,
    union_all,
)
from tillwater.sources.buckets import (
    is_bucket_aligned,
    read_bucketed,
    build_parquet_writer,
    write_bucketed,
)
from tillwater.sources.files import Journal, Location

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
COMPACT = "compact"

# A keyed row stores the version that wrote it. DELETED makes it a tombstone for its key.
VERSION, DELETED = "_version", "_deleted"
# The ``dated_by`` column as a date. Spark can skip Parquet pages on DATE but not on TIMESTAMP_NTZ.
DAY_COLUMN = "_day"
_METADATA_COLUMNS: Columns = {VERSION: "int", DELETED: "boolean", DAY_COLUMN: "date"}

# Output larger than this contains more than a Parquet footer, so it can't be empty.
_FOOTER_BYTES = 4096


@dataclass(frozen=True)
class Segment:
    """The Parquet data added by one version. ``where`` is an optional filter on attached data."""

    version: int
    mode: str
    path: str
    where: str | None = None


class Table:
    """A table with the schema ``columns`` at ``location``. Merges need a unique, non-null ``key``.

    Setting ``dated_by`` to a timestamp column optimizes the layout for lookups: the table is
    bucketed regardless of size, and each file is sorted by day. Filters on the key prune files,
    and filters on ``DAY_COLUMN`` skip pages.

    Writes to a table without a key never shuffle. If ``merged_by`` names the key of a downstream
    merge, input already partitioned by that key is stored bucketed, so the merge avoids a shuffle.
    """

    def __init__(
        self,
        location: Location,
        columns: Columns,
        key: Sequence[str] = (),
        dated_by: str = "",
        merged_by: Sequence[str] = (),
    ):
        self.spark = location.spark
        self.location = location
        self.columns = columns
        self.key = tuple(key)
        self.dated_by = dated_by
        self.bucket_key = self.key or tuple(merged_by)
        self.journal = Journal(location / "versions")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest snapshot by default."""
        version = self.journal.last_number() if version is None else version
        if version == 0:
            return Snapshot(self, 0, (), {})
        record = self.journal.read(version)
        segments = tuple(Segment(**fields) for fields in record["segments"])
        return Snapshot(self, version, segments, record["marks"])

    def read(self) -> DataFrame:
        """Read the latest snapshot, isolated from later writes. A missing table reads as empty."""
        return self.snapshot().read()

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if self.journal.last_number() == 0:
            self.mark({})

    def mark(self, marks: dict) -> Snapshot:
        """Commit progress marks without changing any data."""
        return self.snapshot().commit(APPEND, None, marks)

    def replace(self, df: DataFrame, marks: dict | None = None) -> Snapshot:
        """Overwrite the table with ``df``."""
        return self._write(REPLACE, conform_to_schema(df, self.columns), marks)

    def append(self, df: DataFrame, marks: dict | None = None) -> Snapshot:
        """Append ``df`` without checking for existing keys."""
        return self._write(APPEND, conform_to_schema(df, self.columns), marks)

    def insert_missing(self, df: DataFrame, marks: dict | None = None) -> Snapshot:
        """Insert one row for each new key, leaving existing rows unchanged."""
        return self.append(
            get_rows_to_insert(
                conform_to_schema(df, self.columns), self.read(), self.key
            ),
            marks,
        )

    def upsert(
        self, df: DataFrame, marks: dict | None = None, delete: DataFrame | None = None
    ) -> Snapshot:
        """Upsert ``df`` (one row per key) and remove keys in ``delete`` that aren't in ``df``."""
        if not self.key:
            raise ValueError(f"{self.location} has no key to upsert by")
        df = conform_to_schema(df, self.columns)
        if delete is not None:
            df = union_all([df, delete.selectExpr(*self.key, f"true AS {DELETED}")])
        return self._write(UPSERT, df, marks)

    def attach(self, path: str, where: str | None = None) -> Snapshot:
        """Append existing Parquet data without copying it, optionally filtered by ``where``."""
        if self.key:
            raise ValueError(
                f"{self.location} has a key, which attached rows might repeat"
            )
        return self.snapshot().commit(APPEND, Location(self.spark, path), where=where)

    def rewrite(self, df: DataFrame) -> Snapshot:
        """Rewrite the current rows, ``df``, as one segment. Incremental readers see no changes."""
        return self._write(COMPACT, df, None)

    def compact(self) -> Snapshot:
        """Compact the segments into one, so that reads are a plain scan again.

        A bucketed result has as many buckets as the session has shuffle partitions.
        """
        snapshot = self.snapshot()
        return self.rewrite(snapshot.read()) if len(snapshot.segments) > 1 else snapshot

    def superseded_folders(self) -> list[Location]:
        """List data folders the current version doesn't reference. Don't call during a write."""
        snapshot = self.snapshot()
        data_dir = self.location / "data"
        return [
            data_dir / name
            for name in data_dir.names()
            if name not in repr((snapshot.segments, snapshot.marks))
        ]

    def stage(
        self, df: DataFrame, *partition_by: str, mode: str = UPSERT, sort_by: str = ""
    ) -> Location:
        """Write ``df`` to a new folder, invisible to readers until it is committed with ``mode``.

        ``partition_by`` writes a ``column=value`` subfolder for each value in a single pass.
        Buckets are sorted by ``sort_by``, or by day if the table has ``dated_by`` set.
        """
        snapshot, num_buckets = self.snapshot(), 0
        if not self.key:
            num_buckets = self._buckets_on_arrival(df)
        elif snapshot.segments and mode in (APPEND, UPSERT):
            num_buckets = _parse_bucket_count(snapshot.segments[0].path)
        elif self.dated_by or not fits_broadcast_threshold(df):
            num_buckets = get_shuffle_partitions(self.spark)
        if self.key and VERSION not in df.columns:
            df = df.withColumn(VERSION, F.lit(snapshot.version + 1))
        if self.dated_by:
            df = df.withColumn(DAY_COLUMN, F.col(self.dated_by).cast("date"))
        folder = (self.location / "data").new_child(f"{num_buckets}-")
        if num_buckets:
            # Spark skips this shuffle if the data is already partitioned by exactly the key.
            df = df.repartition(num_buckets, *self.key) if self.key else df
            options = (
                {"sort_by": DAY_COLUMN, "small_pages": True}
                if self.dated_by
                else {"sort_by": sort_by}
            )
            write_bucketed(
                df, folder, num_buckets, self.bucket_key, partition_by, **options
            )
        else:
            build_parquet_writer(df).partitionBy(*partition_by).parquet(str(folder))
        return folder

    def path_of(self, folder: Location) -> str:
        """Return the folder's path as stored in a commit record.

        Paths inside the table are relative, so the table can be moved.
        """
        return folder.absolute().removeprefix(f"{self.location.absolute()}/")

    def read_folders(self, paths: Sequence[str], extra_columns: Columns) -> DataFrame:
        """Read ``paths``, in ``path_of`` format, with the table schema plus ``extra_columns``."""
        columns = self.columns | extra_columns

        def scan(num_buckets: int, group_paths: list[str]) -> DataFrame:
            if num_buckets:
                return read_bucketed(
                    self.location, group_paths, columns, num_buckets, self.bucket_key
                )
            full_paths = (
                f"{self.location}/{p}" if p.startswith("data/") else p
                for p in group_paths
            )
            return self.spark.read.schema(to_ddl(columns)).parquet(*full_paths)

        if paths:
            return union_all(
                scan(n, list(group)) for n, group in groupby(paths, _parse_bucket_count)
            )
        null_exprs = (
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in columns.items()
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def read_upserts(self, paths: Sequence[str]) -> DataFrame:
        """Read ``paths`` as if they had been upserted, in order, into an empty table."""
        segments = tuple(
            Segment(version, UPSERT, path) for version, path in enumerate(paths)
        )
        return Snapshot(self, len(segments), segments, {}).read()

    def _buckets_on_arrival(self, df: DataFrame) -> int:
        """Return the bucket count for writing ``df`` without a shuffle, or 0 for no bucketing."""
        if not self.bucket_key or fits_broadcast_threshold(df):
            return 0
        num_buckets = get_shuffle_partitions(self.spark)
        return num_buckets if is_bucket_aligned(df, num_buckets, self.bucket_key) else 0

    def _write(self, mode: str, df: DataFrame, marks: dict | None) -> Snapshot:
        """Stage and commit ``df``.

        An empty append or upsert adds no segment, so downstream jobs see no data change.
        """
        snapshot = self.snapshot()
        folder = self.stage(df, mode=mode)
        may_be_empty = mode in (APPEND, UPSERT) and folder.size() <= _FOOTER_BYTES
        if may_be_empty and self.read_folders([self.path_of(folder)], {}).isEmpty():
            return snapshot.commit(mode, None, marks)
        return snapshot.commit(mode, folder, marks)


@dataclass(frozen=True)
class Snapshot:
    """The state of a table at one version. Version 0 means the table doesn't exist yet."""

    table: Table
    version: int
    segments: tuple[Segment, ...]
    marks: dict

    @property
    def data_version(self) -> int:
        """The latest version that changed data, ignoring marks-only commits and compactions."""
        return self.segments[-1].version if self.segments else 0

    def has_marks(self, marks: dict) -> bool:
        """Return whether all of ``marks`` are already committed with exactly these values."""
        return marks.items() <= self.marks.items()

    def attached_folders(self) -> list[Location]:
        """Return the external data folders attached to the table."""
        paths = (segment.path for segment in self.segments)
        return [
            Location(self.table.spark, path)
            for path in paths
            if not path.startswith("data/")
        ]

    def read(self, where: str = "true") -> DataFrame:
        """Read the rows matching ``where``, which may also reference ``DAY_COLUMN``."""
        return self._visible(self.segments, where)

    def matching(self, values_df: DataFrame) -> DataFrame:
        """Read the rows matching the distinct values in ``values_df`` on the same-named column."""
        return filter_by_values(
            self.read(), values_df, unique=tuple(values_df.columns) == self.table.key
        )

    def changed_since(self, version: int) -> DataFrame:
        """Return the current state of the rows inserted or updated after ``version``."""
        return self._visible(self._segments_since(version))

    def writes_since(self, version: int) -> DataFrame:
        """Scan all rows written after ``version``, including superseded and deleted ones."""
        df = self._scan(self._segments_since(version))
        # Without a key, a flagged row is not a tombstone: it was never part of the table.
        return df if self.table.key else df.where(f"{DELETED} IS NULL")

    def replaced_since(self, version: int) -> bool:
        """Return whether the table was overwritten after ``version``."""
        return any(segment.mode == REPLACE for segment in self._segments_since(version))

    def commit(
        self,
        mode: str,
        folder: Location | None,
        marks: dict | None = None,
        where: str | None = None,
    ) -> Snapshot:
        """Commit the data in ``folder``, if any, and the updated marks as the next table version.

        Raises FileExistsError if another writer has committed since this snapshot was taken.
        """
        table, version = self.table, self.version + 1
        segments = () if mode in (REPLACE, COMPACT) else self.segments
        if folder:
            segment_version = self.data_version if mode == COMPACT else version
            segments += (Segment(segment_version, mode, table.path_of(folder), where),)
        new_snapshot = Snapshot(table, version, segments, self.marks | (marks or {}))
        record = {"segments": list(map(asdict, segments)), "marks": new_snapshot.marks}
        table.journal.write(version, {"columns": table.columns} | record)
        return new_snapshot

    def _segments_since(self, version: int) -> tuple[Segment, ...]:
        """Return the segments added after ``version``, using pre-compaction segments if needed."""
        newer = tuple(segment for segment in self.segments if segment.version > version)
        if version and newer and newer[0].mode == COMPACT:
            return (
                self.table.snapshot(newer[0].version)._segments_since(version)
                + newer[1:]
            )
        return newer

    def _visible(self, segments: Sequence[Segment], where: str = "true") -> DataFrame:
        """Read ``segments``, excluding superseded and deleted rows. Supports predicate pushdown."""
        df, key = self._scan(segments), self.table.key
        if upserts := [segment for segment in segments[1:] if segment.mode == UPSERT]:
            upsert_keys_df = self._scan(upserts).selectExpr(
                *(f"{n} AS later_{n}" for n in (*key, VERSION))
            )
            join_conditions = [
                f"{VERSION} < later_{VERSION}",
                *(f"{name} = later_{name}" for name in key),
            ]
            # A shuffle hash join on each bucket's upserted keys avoids sorting the table.
            upsert_keys_df = (
                upsert_keys_df
                if fits_broadcast_threshold(upsert_keys_df)
                else upsert_keys_df.hint("shuffle_hash")
            )
            df = df.join(
                upsert_keys_df, F.expr(" AND ".join(join_conditions)), "left_anti"
            )
        return df.where(f"{DELETED} IS NULL AND ({where})").drop(*_METADATA_COLUMNS)

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        scans = []
        for where, group in groupby(segments, lambda segment: segment.where):
            df = self.table.read_folders(
                [segment.path for segment in group], _METADATA_COLUMNS
            )
            scans.append(df.where(where) if where else df)
        return union_all(scans or [self.table.read_folders([], _METADATA_COLUMNS)])


def _parse_bucket_count(path: str) -> int:
    """Parse the bucket count from a staged folder's name prefix. Return 0 for unbucketed data."""
    return (
        int(path.removeprefix("data/").partition("-")[0])
        if path.startswith("data/")
        else 0
    )
