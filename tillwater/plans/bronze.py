"""Bronze layer: ingest landed CSV files into typed, append-only tables with lineage.

Fields are parsed by position, so an unexpected header would put values in the wrong columns.
Such files are rejected entirely and recorded in the source's file log; other files still load.
Landed files are read only once: headers are validated from the data staged by that pass.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.literals import timestamp_literal
from tillwater.functions.parsing import parse_header, header_matches
from tillwater.model import Columns, Entity, RunContext
from tillwater.operators.joins import skew_safe_join
from tillwater.plans.lake import Lake
from tillwater.runtime import (
    fits_broadcast_threshold,
    materialize,
    materialize_if_expensive,
)
from tillwater.sources.landing import (
    INCREMENTAL,
    INITIAL,
    LandingFolder,
    parse_by_position,
    cast_columns,
    with_line_order,
)
from tillwater.sources.streams import process_available_batches
from tillwater.sources.table import APPEND, DELETED, REPLACE

# Per-line metadata for file validation. Nearly all records contain a date, so ``_undated`` is null.
_LINE_COLUMNS: Columns = {
    "_file": "string",
    "_block": "bigint",
    "_line": "bigint",
    "_undated": "string",
    "_kind": "string",
}


def load_initial(lake: Lake, entity: Entity, run: RunContext) -> None:
    """Overwrite a source's Bronze table with the contents of its initial files.

    Raises ValueError if incremental files are already loaded, as their rows would be lost for good.
    """
    table = lake.bronze(entity)
    if table.snapshot().marks:
        raise ValueError(f"{table.location} already holds incremental files")
    lines_df = lake.landing(entity, INITIAL).lines(entity.columns)
    lines_df = lines_df.withColumn("delivery", F.lit(initial_file_name(entity)))
    _load(lake, entity, lines_df, run, REPLACE)


def ingest_new_files(
    lake: Lake, entity: Entity, run: RunContext, folder: LandingFolder | None = None
) -> None:
    """Append the files that have landed since the last call, each exactly once, then stop."""
    folder, file_log = folder or lake.landing(entity, INCREMENTAL), lake.file_log(
        entity
    )
    # The stream discovers all its files before the first batch, so one listing covers every batch.
    list_files = cache(lambda: materialize(folder.files()))

    def append_batch(batch_df: DataFrame, marks: dict) -> None:
        _load(
            lake,
            entity,
            _with_delivery(batch_df, list_files, folder),
            run,
            APPEND,
            marks,
        )

    checkpoint = lake.checkpoint(f"bronze_{entity.name}/{folder.path}")
    process_available_batches(
        folder.line_stream(entity.columns),
        lake.bronze(entity),
        checkpoint,
        append_batch,
    )
    if not (log_snapshot := file_log.snapshot()).has_marks(
        completion_marks := {folder.path: log_snapshot.data_version}
    ):
        file_log.mark(completion_marks)


def initial_file_name(entity: Entity) -> str:
    """Return the file name of a source's full extract, also used as its rows' lineage."""
    return f"{entity.name}_initial.csv"


def get_loaded_files(lake: Lake, entity: Entity, folder: LandingFolder) -> DataFrame:
    """Return ``_file`` and ``delivery`` for accepted files loaded by a completed Bronze stream."""
    file_log = lake.file_log(entity)
    processed_df = file_log.snapshot(
        file_log.snapshot().marks.get(folder.path, 0)
    ).read()
    return processed_df.where(f"accepted AND {folder.holds('delivery')}").select(
        "_file", "delivery"
    )


def get_rejected_files(lake: Lake, entity: Entity) -> DataFrame:
    """Return rejected deliveries and their headers (null if the first line contains a date)."""
    rejected_df = lake.file_log(entity).read().where("NOT accepted")
    return rejected_df.select("delivery", "header").distinct()


def _load(
    lake: Lake,
    entity: Entity,
    lines_df: DataFrame,
    run: RunContext,
    mode: str,
    marks: dict | None = None,
) -> None:
    """Stage all lines, log each file's validation result, and commit the accepted files' records.

    Headers and blank lines are stored with the records but soft-deleted, so readers never see them.
    Writing them to a separate partition would make Spark sort all lines and spill on large files.
    """
    table = lake.bronze(entity)
    file_log = lake.file_log(entity)
    base_snapshot = table.snapshot()
    df = _parse_lines(lines_df, entity, run)
    staged_folder = table.stage(
        df.selectExpr("*", f"if(_kind = 'record', NULL, true) AS {DELETED}")
    )
    df = table.read_folders([table.path_of(staged_folder)], _LINE_COLUMNS)
    log_snapshot = file_log.upsert(
        _validate_files(df, entity, lake.landing(entity, INCREMENTAL))
    )

    header_issues_df = log_snapshot.changed_since(log_snapshot.version - 1).where(
        "NOT accepted OR header_lines > 1"
    )
    if header_issues_df.isEmpty():
        has_changes = mode == REPLACE or not df.where("_kind = 'record'").isEmpty()
        commit_folder = staged_folder if has_changes else None
    else:
        commit_folder = table.stage(
            _filter_accepted_records(
                df, materialize_if_expensive(header_issues_df)
            ).select(*table.columns)
        )
        staged_folder.delete_if_own()
    base_snapshot.commit(mode, commit_folder, marks)


def _parse_lines(lines_df: DataFrame, entity: Entity, run: RunContext) -> DataFrame:
    return cast_columns(
        parse_by_position(with_line_order(lines_df), entity.columns),
        entity.columns,
        f"{timestamp_literal(run.time)} AS _ingested_at",
        "delivery AS _source_file",
        r"if(line_text RLIKE r'\d{4}-\d\d-\d\d', NULL, line_text) AS _undated",
        *(name for name in _LINE_COLUMNS if name != "_undated"),
    )


def _validate_files(df: DataFrame, entity: Entity, landing: LandingFolder) -> DataFrame:
    # Pre-aggregate by ``_undated`` so each task emits only a few rows per file and avoids a sort.
    line_stats_df = df.groupBy("_file", "_undated").agg(
        F.expr("min(_line) FILTER (WHERE _block = 0) AS first"),
        F.expr("count_if(_kind = 'header') AS header_lines"),
    )
    headers_df = line_stats_df.groupBy("_file").agg(
        F.expr("min_by(_undated, first) AS header"),
        F.expr("sum(header_lines) AS header_lines"),
    )
    has_valid_header = header_matches(parse_header("header"), entity.columns)
    delivery_expr = landing.delivery_name("_file")
    return headers_df.selectExpr(
        "*", f"{delivery_expr} AS delivery", f"{has_valid_header} AS accepted"
    )


def _filter_accepted_records(df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Return the records of accepted files, treating repeated header lines as records."""
    row_number = F.expr("row_number() OVER (PARTITION BY _file ORDER BY _block, _line)")
    repeated_headers_df = (
        df.where("_kind = 'header'").withColumn("_line", row_number).where("_line > 1")
    )
    rejected_df = validation_df.where("NOT accepted").select("_file")
    return skew_safe_join(
        df.where("_kind = 'record'").union(repeated_headers_df),
        rejected_df,
        "_file",
        "left_anti",
    )


def _with_delivery(
    lines_df: DataFrame, list_files: Callable[[], DataFrame], folder: LandingFolder
) -> DataFrame:
    """Add ``delivery``, preserving line order. At scale, a lookup is faster than decoding paths."""
    if not fits_broadcast_threshold(lines_df) and fits_broadcast_threshold(
        list_files()
    ):
        return skew_safe_join(lines_df, list_files(), "_file")
    return lines_df.withColumn("delivery", F.expr(folder.delivery_name("_file")))
