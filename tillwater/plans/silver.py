"""Silver layer: validated, deduplicated tables with referential integrity.

Each job records the input versions it has merged in its table's commit metadata (``marks``). Runs
are incremental: they start from the new Bronze rows and write nothing if there are no changes. If
an input has been replaced, the table is fully rebuilt, regardless of its contents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.compare import as_struct
from tillwater.model import (
    ENTITIES,
    FORMER_ORDER,
    DEPENDENCY_TIERS,
    Entity,
    RunContext,
    with_ancestors,
)
from tillwater.operators.history import Scd2History
from tillwater.operators.joins import filter_by_values, prefilter_with_bloom
from tillwater.operators.parents import (
    IS_ORPHAN,
    MISSING_PARENTS_COLUMN,
    build_orphan_errors,
    with_missing_parents,
)
from tillwater.operators.quality import (
    build_pass_condition,
    get_rejected_rows,
    valid_rows,
    with_dq_result,
)
from tillwater.operators.versions import former, join_latest_with_stored
from tillwater.plans.lake import Lake
from tillwater.runtime import (
    run_in_parallel,
    fits_broadcast_threshold,
    materialize,
    materialize_if_expensive,
    get_shuffle_partitions,
    use_small_splits,
    union_all,
)
from tillwater.sources.table import DELETED, REPLACE, UPSERT, Snapshot, Table

# Maps each parent source to a DataFrame with one row per existing key.
Parents = Mapping[Entity, DataFrame]


def refresh_silver(
    lake: Lake,
    run: RunContext,
    entities: Sequence[Entity] = ENTITIES,
    external: Parents | None = None,
    downstream_steps: Sequence[Callable[[], object]] = (),
) -> None:
    """Refresh the Silver and error tables of the given sources, merging their parents first.

    No step depends on the error tables, so they are written in parallel with the merges and with
    ``downstream_steps``, which start once Silver is complete.
    """

    def merge_and_run_downstream() -> None:
        merge_silver(lake, run, entities, external)
        orphan_steps = [
            partial(quarantine_orphans, lake, e) for e in entities if e.parents
        ]
        run_in_parallel(lake.spark, [*downstream_steps, *orphan_steps])

    reject_steps = [
        partial(quarantine_rejects, lake, entity, run) for entity in entities
    ]
    run_in_parallel(lake.spark, [merge_and_run_downstream, *reject_steps])


def merge_silver(
    lake: Lake,
    run: RunContext,
    entities: Sequence[Entity] = ENTITIES,
    external: Parents | None = None,
) -> None:
    """Merge the given sources and their ancestors: dimensions, then orders, then order details.

    Ancestors whose keys are given in ``external`` are kept outside this lakehouse and not merged.
    """
    to_merge = set(with_ancestors(*entities)).difference(external or ())
    # Use small splits because each task sorts its input to emit only one version per key.
    with use_small_splits(lake.spark):
        for tier in DEPENDENCY_TIERS:
            merges = [
                partial(merge_source, lake, e, run, external)
                for e in tier
                if e in to_merge
            ]
            run_in_parallel(lake.spark, merges)


def merge_source(
    lake: Lake, entity: Entity, run: RunContext, external: Parents | None = None
) -> None:
    """Merge a source's Bronze rows into its Silver table."""
    if entity.keeps_history:
        _merge_history(lake, entity, run)
    else:
        _merge_latest(lake, entity, run, external or {})


def check_quality(lake: Lake, entity: Entity, run: RunContext) -> DataFrame:
    """Stage valid rows, quarantine the rest, and return all rows with their data quality result."""
    df = lake.bronze(entity).read()
    stage_valid = partial(
        lake.valid_rows(entity).replace, valid_rows(df, entity.rules, run.today)
    )
    run_in_parallel(
        lake.spark, [stage_valid, partial(quarantine_rejects, lake, entity, run)]
    )
    return with_dq_result(df, entity.rules, run.today)


def quarantine_rejects(lake: Lake, entity: Entity, run: RunContext) -> None:
    """Insert new Bronze rows that fail a data quality rule into the source's error table."""
    error_table = lake.rejects(entity)
    bronze = lake.bronze(entity).snapshot()
    last_version = error_table.snapshot().marks.get("bronze")
    if last_version != bronze.data_version:
        rejects = get_rejected_rows(
            bronze.changed_since(last_version or 0), entity.rules, run.today
        )
        error_table.insert_missing(rejects, {"bronze": bronze.data_version})


def quarantine_orphans(lake: Lake, entity: Entity) -> None:
    """Insert newly detected orphan rows into the source's error table."""
    error_table = lake.orphans(entity)
    silver = lake.silver(entity)
    folders = silver.snapshot().marks.get("orphans", [])
    logged = error_table.snapshot().marks.get("orphans")
    if logged != folders:
        new_orphans = _read_orphan_rows(
            silver, [path for path in folders if path not in (logged or ())]
        )
        error_table.insert_missing(
            build_orphan_errors(new_orphans), {"orphans": folders}
        )


def repair_history(lake: Lake, entity: Entity, run: RunContext) -> DataFrame:
    """Backfill an SCD2 history with all valid Bronze rows missing from it.

    This covers new rows, plus late-arriving and intermediate versions skipped by ``merge_source``.
    Returns the full history, with ``row_change`` set to inserted, updated or kept.
    """
    table = lake.silver(entity)
    bronze = lake.bronze(entity).snapshot()
    before = table.snapshot()
    if _must_rebuild(before, {"bronze": bronze}):
        merge_source(lake, entity, run)
    else:
        existing = before.read().withColumnRenamed("effective_from", entity.version)
        versions = valid_rows(bronze.read(), entity.rules, run.today)
        missing = materialize_if_expensive(
            versions.exceptAll(existing.select(versions.columns))
        )
        insert_history_versions(table, entity, missing, {"bronze": bronze.data_version})

    after = table.snapshot()
    change_expr = f"if(_load > {before.version}, 'inserted', 'updated') AS _change"
    changes = after.changed_since(before.version).selectExpr(*table.key, change_expr)
    df = after.read().join(changes, list(table.key), "left")
    return df.selectExpr(
        *get_scd2_history(entity).columns, "coalesce(_change, 'kept') AS row_change"
    )


def insert_history_versions(
    table: Table, entity: Entity, versions: DataFrame, marks: dict
) -> None:
    """Insert valid versions that are not yet stored into an SCD2 history, in time order."""
    snapshot = table.snapshot()
    scd2 = get_scd2_history(entity)
    updates = (
        scd2.splice(snapshot.read(), versions)
        if snapshot.segments
        else scd2.build(versions)
    )
    table.upsert(with_version_ids(snapshot, updates), marks)


def get_scd2_history(entity: Entity) -> Scd2History:
    """Return the SCD Type 2 operator for a source, tracking all of its attributes."""
    return Scd2History(
        entity.key, entity.version, entity.attributes, ties=entity.recency[1:]
    )


def read_silver(lake: Lake, entity: Entity) -> DataFrame:
    """Read a Silver table without its internal maintenance columns."""
    columns = (
        get_scd2_history(entity).columns
        if entity.keeps_history
        else entity.bronze_columns
    )
    return lake.silver(entity).read().select(*columns)


def get_current_rows(entity: Entity, silver: DataFrame) -> DataFrame:
    """Return the current Silver row for each key, using the source's column names."""
    if not entity.keeps_history:
        return silver
    return silver.where("is_current").withColumnRenamed(
        "effective_from", entity.version
    )


def flag_orphans(
    df: DataFrame, entity: Entity, parents: Parents, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Flag rows with a foreign key that has no match in the parent's current rows."""
    parent_keys = {
        p.reason: parents[p.entity].select(p.entity.key) for p in entity.parents
    }
    return with_missing_parents(df, parent_keys, drawn_from)


def read_parents(lake: Lake, entity: Entity) -> Parents:
    """Read the current Silver rows of a source's parents."""
    return {
        p.entity: get_current_rows(p.entity, lake.silver(p.entity).read())
        for p in entity.parents
    }


def get_pending_orphans(silver: Snapshot) -> DataFrame:
    """Return the flagged rows that are their key's latest version but still lack a parent."""
    return _read_orphan_rows(silver.table, silver.marks.get("orphans", []))


def compact_silver(lake: Lake, entity: Entity) -> None:
    """Compact a Silver table and consolidate its pending orphans into one folder."""
    snapshot = lake.silver(entity).compact()
    if len(snapshot.marks.get("orphans", [])) > 1:
        orphan_folder = snapshot.table.stage(get_pending_orphans(snapshot))
        snapshot.table.mark({"orphans": [snapshot.table.path_of(orphan_folder)]})


def commit_by_outcome(
    snapshot: Snapshot,
    classified: DataFrame,
    orphan_folders: list[str],
    marks: dict,
    mode: str = UPSERT,
    sort_by: str = "",
) -> None:
    """Split rows by ``outcome``, committing accepted rows to the table.

    Any new orphan folder is listed after the existing ``orphan_folders`` in the commit's marks.
    """
    table = snapshot.table
    staged = table.stage(classified, "outcome", mode=mode, sort_by=sort_by)
    accepted = staged / "outcome=accepted"
    orphans = staged / "outcome=orphan"
    if mode == REPLACE:
        accepted.make_folder()
    orphan_folders = (
        [*orphan_folders, table.path_of(orphans)]
        if orphans.exists()
        else orphan_folders
    )
    snapshot.commit(
        mode,
        accepted if accepted.exists() else None,
        marks | {"orphans": orphan_folders},
    )


def with_version_ids(snapshot: Snapshot, df: DataFrame) -> DataFrame:
    """Assign surrogate keys to new SCD2 rows for the next commit, preserving existing keys."""
    new_ids = {
        "_load": F.lit(snapshot.version + 1),
        "_row": F.monotonically_increasing_id(),
    }
    id_columns = {
        name: F.coalesce(name, value) if name in df.columns else value
        for name, value in new_ids.items()
    }
    return df.withColumns(id_columns)


def _read_orphan_rows(silver: Table, folders: Sequence[str]) -> DataFrame:
    """Read the orphan rows in ``folders`` with upsert semantics.

    The folders are tracked in Silver's marks so that orphans and table rows commit atomically.
    """
    orphan_table = Table(
        silver.location,
        silver.columns | {MISSING_PARENTS_COLUMN: "array<string>"},
        silver.key,
    )
    return orphan_table.read_upserts(folders)


def _must_rebuild(snapshot: Snapshot, inputs: Mapping[str, Snapshot]) -> bool:
    """Return whether any input, keyed by mark name, was replaced since it was last merged."""
    merged_inputs = inputs.keys() & snapshot.marks.keys()
    return any(
        inputs[name].replaced_since(snapshot.marks[name]) for name in merged_inputs
    )


def _merge_latest(
    lake: Lake, entity: Entity, run: RunContext, external: Parents
) -> None:
    """Upsert new keys and strictly newer versions of existing keys, deferring orphans.

    Pending orphans are re-evaluated along with the new rows. The result matches a full reprocessing
    of Bronze at the cost of an incremental run.
    """
    target = lake.silver(entity).snapshot()
    bronze = lake.bronze(entity).snapshot()
    upstream = {
        parent.entity: lake.silver(parent.entity).snapshot()
        for parent in entity.parents
    }
    inputs = {"bronze": bronze} | {
        parent.name: snapshot for parent, snapshot in upstream.items()
    }
    marks = {name: snapshot.data_version for name, snapshot in inputs.items()}
    if target.has_marks(marks) and not external:
        return
    mode = REPLACE if _must_rebuild(target, inputs) else UPSERT
    baseline = target.table.snapshot(0) if mode == REPLACE else target

    new_rows = bronze.changed_since(baseline.marks.get("bronze", 0))
    retry_rows, orphan_folders = _orphans_to_retry(
        baseline, new_rows, upstream, retry_all=bool(external)
    )
    parents = {
        parent: get_current_rows(parent, snapshot.read())
        for parent, snapshot in upstream.items()
    }
    classified = _classify_rows(
        new_rows.unionByName(retry_rows), entity, baseline, {**parents, **external}, run
    )
    if orphan_folders:
        tombstones = retry_rows.selectExpr(
            entity.key, f"true AS {DELETED}", "'orphan' AS outcome"
        )
        # A union of co-partitioned inputs keeps their partitioning, avoiding a shuffle on write.
        num_buckets = get_shuffle_partitions(lake.spark)
        classified = union_all(
            df.repartition(num_buckets, entity.key) for df in (classified, tombstones)
        )
    # Payment and event IDs are uncorrelated with the data. Sorting by time clusters similar rows.
    sort_by = entity.version if entity.is_order_detail else ""
    commit_by_outcome(target, classified, orphan_folders, marks, mode, sort_by)


def _orphans_to_retry(
    target: Snapshot,
    new_rows: DataFrame,
    parents: Mapping[Entity, Snapshot],
    retry_all: bool,
) -> tuple[DataFrame, list[str]]:
    """Return the pending orphans to retry and the folders to retain for the remaining ones.

    Some parents never arrive, so orphans accumulate. Once they exceed the broadcast threshold, a
    batch of any size retries only those whose key or parent changed, unless ``retry_all`` is set.
    """
    folders = target.marks.get("orphans", [])
    pending = get_pending_orphans(target).drop(MISSING_PARENTS_COLUMN, FORMER_ORDER)
    if retry_all or not folders or fits_broadcast_threshold(pending):
        return pending, []
    changed_keys = [new_rows.select(*target.table.key)]
    for parent, snapshot in parents.items():
        changed_keys.append(
            snapshot.writes_since(target.marks[parent.name]).select(parent.key)
        )
    return (
        materialize(
            union_all(
                prefilter_with_bloom(pending, keys, *keys.columns)
                for keys in changed_keys
            )
        ),
        folders,
    )


def _classify_rows(
    df: DataFrame, entity: Entity, target: Snapshot, parents: Parents, run: RunContext
) -> DataFrame:
    """Set each key's latest valid row's ``outcome`` to accepted or orphan; drop outdated rows."""
    valid = valid_rows(df, entity.rules, run.today)
    latest = join_latest_with_stored(valid, target.read(), entity.key, entity.recency)
    recency = [entity.version, "_ingested_at"]
    classified = flag_orphans(latest, entity, parents, drawn_from=df).selectExpr(
        *target.table.columns,
        MISSING_PARENTS_COLUMN,
        f"""CASE WHEN {as_struct(recency)} < {as_struct(map(former, recency))} THEN 'outdated'
                 WHEN {IS_ORPHAN} THEN 'orphan'
                 WHEN {entity.version} = {former(entity.version)} THEN 'outdated'
                 ELSE 'accepted' END AS outcome""",
    )
    return classified.where("outcome != 'outdated'")


def _merge_history(lake: Lake, entity: Entity, run: RunContext) -> None:
    """Build the full SCD2 history for a new Bronze table, or else merge each key's latest version.

    The latest version is selected from all of the key's Bronze rows, because a version with no
    attribute changes isn't stored but still takes precedence over late-arriving ones.
    """
    table = lake.silver(entity)
    bronze = lake.bronze(entity).snapshot()
    target = table.snapshot()
    marks = {"bronze": bronze.data_version, "today": str(run.today)}
    if target.has_marks(marks):
        return
    scd2 = get_scd2_history(entity)
    versions = valid_rows(bronze.read(), entity.rules, run.today)
    if not target.version or _must_rebuild(target, {"bronze": bronze}):
        table.replace(with_version_ids(target, scd2.build(versions)), marks)
        return
    keys = materialize_if_expensive(
        _get_changed_keys(entity, bronze, target.marks, run)
    )
    updates = scd2.advance(
        prefilter_with_bloom(target.read(), keys, entity.key),
        filter_by_values(versions, keys),
    )
    table.upsert(with_version_ids(target, updates), marks)


def _get_changed_keys(
    entity: Entity, bronze: Snapshot, last_marks: dict, run: RunContext
) -> DataFrame:
    """Return the keys of valid rows that are new since the last run or no longer future-dated."""
    candidates = bronze.changed_since(last_marks.get("bronze", 0))
    date_rules = [rule for rule in entity.rules if rule.depends_on_date]
    last_run_date = date.fromisoformat(last_marks.get("today", str(date.min)))
    if date_rules and last_run_date < run.today:
        candidates = candidates.unionByName(
            bronze.read().where(
                f"NOT {build_pass_condition(date_rules, last_run_date)}"
            )
        )
    return valid_rows(candidates, entity.rules, run.today).select(entity.key).distinct()
