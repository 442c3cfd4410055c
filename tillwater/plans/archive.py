"""Archive loaded deliveries to keep file listing in the landing zone fast.

Files are renamed to the same relative path under ``archive``. Each move is atomic, never rewrites
or deletes data, and can be reversed by renaming the file back.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.literals import timestamp_literal
from tillwater.model import ENTITIES, RunContext
from tillwater.operators.joins import filter_by_values
from tillwater.plans.bronze import get_loaded_files
from tillwater.plans.lake import Lake
from tillwater.runtime import materialize, union_all
from tillwater.sources.landing import INCREMENTAL, LandingFolder, delivery_time_sql
from tillwater.sources.renames import rename_all

RETENTION = timedelta(days=14)


def archive_loaded_files(
    lake: Lake, run: RunContext, retention: timedelta = RETENTION
) -> None:
    """Archive files loaded into Bronze whose file name timestamp is older than ``retention``.

    Each file's line count, byte count and checksum are recorded in ``lake.archived`` before the
    move and verified afterwards. Mismatched files are moved back, and ValueError is raised.
    """
    landing, archive = get_landing_and_archive_zones(lake)
    expired_df = (
        _get_all_loaded_files(lake).where(_is_expired(run, retention)).select("_file")
    )
    pending_df = materialize(
        landing.files().join(expired_df, "_file", "left_semi").select("_file")
    )
    landing_stats_df = _compute_file_stats(
        landing, filter_by_values(landing.text(), pending_df)
    )
    lake.archived.upsert(landing_stats_df.withColumn("verified", F.lit(False)))

    unverified_df = materialize(
        lake.archived.read().where("NOT verified").drop("verified")
    )
    if unverified_df.isEmpty():
        return
    move_files(unverified_df, landing, archive)
    moved_df = archive.files().selectExpr(
        "_file", f"{archive.below_root('_file')} AS path"
    )
    moved_df = materialize(
        moved_df.join(unverified_df, "path", "left_semi").select("_file")
    )
    archive_stats_df = _compute_file_stats(
        archive, filter_by_values(archive.text(), moved_df)
    )
    mismatched_df = materialize(unverified_df.exceptAll(archive_stats_df))
    if mismatch := mismatched_df.first():
        move_files(mismatched_df, archive, landing)
        raise ValueError(f"{mismatch.path} differs in the archive from what had landed")
    lake.archived.upsert(unverified_df.withColumn("verified", F.lit(True)))


def get_landing_and_archive_zones(lake: Lake) -> tuple[LandingFolder, LandingFolder]:
    """Return the root landing zone and its counterpart in the archive."""
    return LandingFolder(lake.root, "landing"), LandingFolder(
        lake.root / "archive", "landing"
    )


def move_files(files: DataFrame, source: LandingFolder, target: LandingFolder) -> None:
    """Rename each file ``path`` from ``source`` to ``target``, skipping files already moved."""
    if failure := rename_all(files, source.root, target.root).first():
        source_path = source.root / failure.path
        target_path = target.root / failure.path
        if failure.taken:
            raise FileExistsError(f"{target_path} was written by someone else")
        raise OSError(f"could not rename {source_path} to {target_path}")


def build_archive_report(
    lake: Lake, run: RunContext, retention: timedelta = RETENTION
) -> DataFrame:
    """Report each delivery's landing time, archive eligibility and line counts per zone."""

    def get_zone_stats(zone: LandingFolder, count_column: str) -> DataFrame:
        padding_offset_df = _compute_file_stats(zone, zone.padding()).selectExpr(
            "delivery", "-lines", "-text_bytes"
        )
        stats_df = _compute_file_stats(zone, zone.text()).selectExpr(
            "delivery", f"lines {count_column}", "text_bytes"
        )
        return stats_df.union(padding_offset_df)

    zone_stats = map(
        get_zone_stats, get_landing_and_archive_zones(lake), ("landed", "archived")
    )
    files = union_all(
        [
            *zone_stats,
            _get_all_loaded_files(lake).selectExpr("delivery", "true AS loaded"),
        ]
    )
    deliveries_df = files.groupBy("delivery").agg(
        F.expr("count(loaded) > 0 AS loaded"),
        F.expr("coalesce(sum(landed), 0) AS lines_in_landing"),
        F.expr("coalesce(sum(archived), 0) AS lines_in_archive"),
        F.expr("sum(text_bytes) AS text_bytes"),
    )
    return deliveries_df.selectExpr(
        "delivery AS file_path",
        f"{delivery_time_sql('delivery')} AS landed_at",
        f"""CASE WHEN NOT loaded THEN 'not_loaded' WHEN landed_at IS NULL THEN 'undated'
                 WHEN {_is_expired(run, retention)} THEN 'archived' ELSE 'recent' END AS action""",
        *deliveries_df.columns[2:],
    )


def _get_all_loaded_files(lake: Lake) -> DataFrame:
    return union_all(
        get_loaded_files(lake, e, lake.landing(e, INCREMENTAL)) for e in ENTITIES
    )


def _is_expired(run: RunContext, retention: timedelta) -> str:
    return (
        f"{delivery_time_sql('delivery')} < {timestamp_literal(run.time - retention)}"
    )


def _compute_file_stats(zone: LandingFolder, lines: DataFrame) -> DataFrame:
    stats_df = lines.groupBy("_file").agg(
        F.expr("count(*) AS lines"),
        F.expr("sum(octet_length(line_text)) AS text_bytes"),
        F.expr("sum(crc32(line_text)) AS checksum"),
    )
    path_exprs = (
        f"{zone.below_root('_file')} AS path",
        f"{zone.delivery_name('_file')} AS delivery",
    )
    return stats_df.selectExpr(*path_exprs, *stats_df.columns[1:])
