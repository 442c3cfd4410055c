"""A directory with one Parquet table per feed, the archive of landed lines and the control state."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwater.functions.literals import timestamp_literal
from tillwater.model import (
    ENTITIES,
    EXTRACT_CONTROL_COLUMNS,
    RUN_CONTROL_COLUMNS,
    Columns,
    Entity,
    to_ddl,
)
from tillwater.sources.streams import read_parquet_stream

Feeds = dict[Entity, DataFrame]

LINE_COLUMNS: Columns = {
    "file_path": "string",
    "line_no": "bigint",
    "line_text": "string",
}
WATERMARK_FILE_COLUMNS: Columns = {"file_path": "string", "json_text": "string"}


def change_log_table_name(entity: Entity) -> str:
    """Return the name of a source's change log table."""
    return entity.feed.replace("_feed", "_changes")


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables at ``<folder>/<name>.parquet``, each a file or a directory.

    A *feed* contains every row received from a source: typed, unvalidated, with audit columns.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def feed(
        self, entity: Entity, ingested_before: datetime | None = None
    ) -> DataFrame:
        """Read a feed, optionally limited to rows ingested before the given time."""
        df = self._read(entity.feed, entity.bronze_columns)
        return (
            df.where(f"_ingested_at < {timestamp_literal(ingested_before)}")
            if ingested_before
            else df
        )

    def feeds(self, ingested_before: datetime | None = None) -> Feeds:
        return {entity: self.feed(entity, ingested_before) for entity in ENTITIES}

    def feed_stream(self, entity: Entity) -> DataFrame:
        return self._stream(entity.feed, entity.bronze_columns)

    def changes(self, entity: Entity) -> DataFrame:
        """Read the database change log (CDC) entries that follow the feed's last batch."""
        return self._read(change_log_table_name(entity), entity.log_columns)

    def change_stream(self, entity: Entity) -> DataFrame:
        return self._stream(change_log_table_name(entity), entity.log_columns)

    def source(self, entity: Entity, predicate: str = "true") -> DataFrame:
        """Read a feed without its audit columns, as a substitute for the source database table."""
        return self._read(entity.feed, entity.columns).where(predicate)

    def landing_lines(self) -> DataFrame:
        return self._read("landing_lines", LINE_COLUMNS)

    def evolving_lines(self) -> DataFrame:
        """Like ``landing_lines``, but from exporters whose schemas evolve over time."""
        return self._read("evolving_lines", LINE_COLUMNS)

    def etl_control(self) -> DataFrame:
        return self._read("etl_control", EXTRACT_CONTROL_COLUMNS)

    def watermark_files(self) -> DataFrame:
        return self._read("watermark_files", WATERMARK_FILE_COLUMNS)

    def run_control(self) -> DataFrame:
        return self._read("run_control", RUN_CONTROL_COLUMNS)

    def _read(self, name: str, columns: Columns) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(self.path(name))

    def _stream(self, name: str, columns: Columns) -> DataFrame:
        # Use a glob so the path can match a single file; a plain path must be a directory.
        return read_parquet_stream(
            self.spark, f"{self.folder}/{{{name}.parquet}}", columns
        )
