"""Run schedule and helpers used by the built-in jobs to replay a dataset.

Incremental jobs run twice: first on the rows ingested before the cutoff, then on the remaining
rows at the end of the period.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwater.functions.literals import timestamp_literal
from tillwater.model import ENTITIES, Entity, RunContext, with_ancestors
from tillwater.plans.lake import Lake
from tillwater.plans.sales import SalesSources, build_sales_fact
from tillwater.plans.silver import merge_silver
from tillwater.plans.view import SilverView
from tillwater.runtime import run_in_parallel
from tillwater.sources.dataset import Dataset
from tillwater.sources.landing import INCREMENTAL, LandingFolder

TODAY = date(2026, 1, 1)
FIRST_RUN = RunContext(datetime(2025, 11, 1), TODAY)
LAST_RUN = RunContext(datetime(2026, 1, 1), TODAY)
# Models are trained on data before this timestamp and evaluated on the rest.
BACKTEST_SPLIT = datetime(2025, 10, 1)

BEFORE_CUTOFF = f"_ingested_at < {timestamp_literal(FIRST_RUN.time)}"
FROM_CUTOFF = f"_ingested_at >= {timestamp_literal(FIRST_RUN.time)}"


def build_silver_view(
    spark: SparkSession, folder: str, cutoff: datetime | None = None
) -> SilverView:
    """Build a Silver view of a dataset, limited to rows ingested before ``cutoff`` if given."""
    return SilverView(Dataset(spark, folder).feeds(cutoff), TODAY)


def build_sales_sources(spark: SparkSession, folder: str) -> SalesSources:
    """Return the latest valid rows of a dataset's five sources."""
    return build_silver_view(spark, folder).shop()


def build_fact_at_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full sales fact as of the cutoff."""
    return build_sales_fact(
        build_silver_view(spark, folder, FIRST_RUN.time).shop(), FIRST_RUN.time
    )


def build_final_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full sales fact from all rows."""
    return build_sales_fact(build_sales_sources(spark, folder), LAST_RUN.time)


def attach_feeds(
    lake: Lake,
    folder: str,
    entities: Sequence[Entity] = ENTITIES,
    predicate: str | None = None,
) -> None:
    """Attach the given entities' feeds to Bronze without copying the data."""
    for entity in entities:
        lake.bronze(entity).attach(
            Dataset(lake.spark, folder).path(entity.feed), predicate
        )


def restore_landing(
    lake: Lake, folder: str, load_type: str, entities: Sequence[Entity]
) -> None:
    """Restore the given entities' initial or incremental files to the landing zone."""
    lines_df = Dataset(lake.spark, folder).landing_lines()
    run_in_parallel(
        lake.spark,
        [partial(lake.landing(e, load_type).restore, lines_df) for e in entities],
    )


def restore_all_files(lake: Lake, lines_df: DataFrame) -> None:
    """Restore incremental files to their source's landing folder and the rest to ``landing/other``."""
    folders = [lake.landing(entity, INCREMENTAL) for entity in ENTITIES]
    unmatched_df = lines_df.where(
        " AND ".join(f"NOT {folder.holds('file_path')}" for folder in folders)
    )
    restore_unmatched = partial(
        LandingFolder(lake.root, "landing/other").land_lines, unmatched_df
    )
    run_in_parallel(
        lake.spark,
        [restore_unmatched, *(partial(folder.restore, lines_df) for folder in folders)],
    )


def build_lake_with_silver(spark: SparkSession, folder: str, *entities: Entity) -> Lake:
    """Create a lakehouse with Silver tables for the given entities and their ancestors."""
    lake = Lake.scratch(spark)
    attach_feeds(lake, folder, with_ancestors(*entities))
    merge_silver(lake, LAST_RUN, entities)
    return lake


def run_twice(
    spark: SparkSession,
    folder: str,
    job: Callable[[Lake, RunContext], object],
    entities: Sequence[Entity] = ENTITIES,
) -> Lake:
    """Run ``job`` in a new lakehouse at the cutoff and again at the end; return the lakehouse."""
    lake = Lake.scratch(spark)
    for run, ingest_filter in ((FIRST_RUN, BEFORE_CUTOFF), (LAST_RUN, FROM_CUTOFF)):
        attach_feeds(lake, folder, entities, ingest_filter)
        job(lake, run)
    return lake
