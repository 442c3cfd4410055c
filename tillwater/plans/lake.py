"""Paths and schemas of the tables and folders in a lakehouse."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tillwater.model import (
    AUDIT_COLUMNS,
    ENTITIES,
    RUN_CONTROL_COLUMNS,
    SALES_COLUMNS,
    Columns,
    Entity,
)
from tillwater.operators.history import INTERVAL_COLUMNS
from tillwater.operators.parents import ORPHAN_COLUMNS
from tillwater.operators.quality import REJECT_COLUMNS
from tillwater.runtime import new_scratch_path, small_frame
from tillwater.sources.dataset import WATERMARK_FILE_COLUMNS
from tillwater.sources.exports import ExportFolder
from tillwater.sources.files import Journal, Location
from tillwater.sources.landing import LandingFolder
from tillwater.sources.table import Table

# Surrogate key of an SCD2 row: the table version that inserted it and a row ID within that version.
VERSION_ID_COLUMNS: Columns = {"_load": "int", "_row": "bigint"}

FILE_LOG_COLUMNS: Columns = {
    "_file": "string",
    "delivery": "string",
    "header": "string",
    "header_lines": "bigint",
    "accepted": "boolean",
}

ARCHIVE_COLUMNS: Columns = {
    "path": "string",
    "delivery": "string",
    "lines": "bigint",
    "text_bytes": "bigint",
    "checksum": "bigint",
    "verified": "boolean",
}

_WATERMARKS = "control/watermark"


def watermark_path(entity: Entity) -> str:
    """Return the path of a source's legacy watermark file, relative to the lakehouse root."""
    return f"{_WATERMARKS}/{entity.name}.json"


class Lake:
    """A stateless handle to the lakehouse under ``root``. All state is kept in storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.gold = self.table("gold/fact_sales", SALES_COLUMNS, "order_id")
        self.exports = ExportFolder(self.root, "exports/fact_sales", SALES_COLUMNS)
        self.staging = Table(
            self.root / "serving/staged_sales", SALES_COLUMNS, merged_by=["order_id"]
        )
        self.serving = Table(
            self.root / "serving/fact_sales",
            SALES_COLUMNS,
            key=["order_id"],
            dated_by="order_date",
        )
        self.control = self.table("control/run_control", RUN_CONTROL_COLUMNS)
        self.archived = self.table("control/archived_files", ARCHIVE_COLUMNS, "path")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lakehouse in the cluster's shared scratch storage."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def table(self, path: str, columns: Columns, *key_columns: str) -> Table:
        return Table(self.root / path, columns, key_columns)

    def tables(self) -> dict[str, Table]:
        """Return the batch and CDC tables, keyed by SQL-compatible name."""
        tables = {}
        for entity in ENTITIES:
            tables[f"files_{entity.name}"] = self.file_log(entity)
            tables[f"bronze_{entity.name}"] = self.bronze(entity)
            tables[f"withdrawn_{entity.name}"] = self.withdrawn(entity)
            tables[entity.silver_table] = self.silver(entity)
            tables[f"valid_{entity.name}"] = self.valid_rows(entity)
            tables[f"rejected_{entity.name}"] = self.rejects(entity)
            tables[f"changes_{entity.name}"] = self.last_changes(entity)
            tables[f"rejected_changes_{entity.name}"] = self.rejected_changes(entity)
            if entity.parents:
                tables[f"orphan_{entity.name}"] = self.orphans(entity)
        return tables | {
            "fact_sales": self.gold,
            "staged_sales": self.staging,
            "served_sales": self.serving,
            "run_control": self.control,
            "archived_files": self.archived,
        }

    def register_views(self) -> None:
        """Register the current snapshots of ``tables``, plus ``export_files``, as temp views."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)
        self.exports.files().createOrReplaceTempView("export_files")

    def checkpoint(self, stream_name: str) -> Location:
        return self.root / f"checkpoints/{stream_name}"

    def extract_log(self, entity: Entity) -> Journal:
        """Return the JSON log of a source's extraction watermarks."""
        return Journal(self.root / f"{_WATERMARKS}/{entity.name}")

    def watermark_files(self) -> DataFrame:
        """Return each source's current watermark record as ``control/watermark/<source>.json``.

        Uses the latest ``extract_log`` entry, falling back to the legacy watermark file.
        """
        records = []
        for entity in ENTITIES:
            log = self.extract_log(entity)
            path = watermark_path(entity)
            if last_number := log.last_number():
                records.append((path, json.dumps(log.read(last_number))))
            elif (self.root / path).exists():
                records.append((path, (self.root / path).read_text()))
        return small_frame(self.spark, records, WATERMARK_FILE_COLUMNS)

    def landing(self, entity: Entity, kind: str) -> LandingFolder:
        return LandingFolder(self.root, f"landing/{entity.name}/{kind}")

    def file_log(self, entity: Entity) -> Table:
        """Return the log of landing files seen by Bronze loads, with header validation results."""
        return self.table(f"control/files/{entity.name}", FILE_LOG_COLUMNS, "_file")

    def bronze(self, entity: Entity) -> Table:
        """Return the table of all ingested rows: typed, but not validated or deduplicated."""
        return self.table(f"bronze/{entity.name}", entity.bronze_columns)

    def withdrawn(self, entity: Entity) -> Table:
        """Return the table of rows removed from Bronze by a rebuild."""
        return self.table(f"bronze/withdrawn_{entity.name}", entity.bronze_columns)

    def valid_rows(self, entity: Entity) -> Table:
        """Return the table of valid Bronze rows, for consumers that need every version."""
        return self.table(f"silver/valid_{entity.name}", entity.bronze_columns)

    def silver(self, entity: Entity) -> Table:
        """Return the table of latest accepted rows per key, or the SCD2 history for customers."""
        path = f"silver/{entity.silver_table}"
        if not entity.keeps_history:
            return self.table(path, entity.merged_columns, entity.key)
        tracked_columns = {
            name: entity.columns[name] for name in (entity.key, *entity.attributes)
        }
        columns = (
            tracked_columns | INTERVAL_COLUMNS | AUDIT_COLUMNS | VERSION_ID_COLUMNS
        )
        return self.table(path, columns, *VERSION_ID_COLUMNS)

    def rejects(self, entity: Entity) -> Table:
        """Return the insert-only table of rows that failed a data quality rule."""
        columns = entity.bronze_columns | REJECT_COLUMNS
        return self.table(f"errors/rejected_{entity.name}", columns, "dq_record_id")

    def orphans(self, entity: Entity) -> Table:
        """Return the insert-only table of keys whose latest row had a missing parent in any run."""
        key_schema = {entity.key: entity.columns[entity.key]}
        columns = (
            entity.bronze_columns if entity.is_order_detail else key_schema
        ) | ORPHAN_COLUMNS
        return self.table(
            f"errors/orphan_{entity.name}", columns, entity.key, "error_reason"
        )

    def last_changes(self, entity: Entity) -> Table:
        """Return the table holding the latest valid CDC event per key.

        Deletes are kept as tombstones so that a late-arriving update can't undo them.
        """
        return self.table(
            f"bronze/changes_{entity.name}", entity.log_columns, entity.key
        )

    def rejected_changes(self, entity: Entity) -> Table:
        """Return the insert-only table of CDC events that are malformed or fail a quality rule."""
        columns = entity.log_columns | REJECT_COLUMNS
        return self.table(
            f"errors/rejected_changes_{entity.name}", columns, "dq_record_id"
        )
