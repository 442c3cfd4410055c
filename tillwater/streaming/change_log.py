"""Change data capture (CDC) from the source database's log, as an alternative to watermark extracts.

Unlike an extract, the log captures deletes and the true order of changes, regardless of their
timestamps. It can continue from where the batch merges left off or populate an empty lakehouse.

Each source's stream stores only the latest valid change per key, in log order. New changes are then
applied to Silver, parent tables first, and Gold is refreshed from Silver.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.model import DEPENDENCY_TIERS, Entity, RunContext
from tillwater.operators.joins import filter_by_values, prefilter_with_bloom
from tillwater.operators.parents import IS_ORPHAN, MISSING_PARENTS_COLUMN
from tillwater.operators.quality import (
    QualityRule,
    get_rejected_rows,
    required,
    valid_rows,
)
from tillwater.operators.versions import (
    get_rows_to_insert,
    former,
    latest_per_key,
    join_latest_with_stored,
    get_rows_to_upsert,
)
from tillwater.plans.gold import refresh_gold
from tillwater.plans.lake import Lake
from tillwater.plans.silver import (
    commit_by_outcome,
    flag_orphans,
    get_scd2_history,
    quarantine_orphans,
    read_parents,
    get_pending_orphans,
    with_version_ids,
)
from tillwater.runtime import (
    run_in_parallel,
    materialize,
    materialize_if_expensive,
    union_all,
)
from tillwater.sources.streams import process_available_batches
from tillwater.sources.table import DELETED, Snapshot

_KNOWN_OP = QualityRule("unknown op", "(op IN ('INSERT', 'UPDATE', 'DELETE')) IS TRUE")
_IS_DELETE = "op <=> 'DELETE'"
_LOG_ORDER = ["log_position", "_ingested_at", "op"]


def apply_change_log(
    lake: Lake, logs: Mapping[Entity, DataFrame], run: RunContext
) -> None:
    """Apply the available CDC events to Silver, the error tables, Gold and the Gold export.

    Events may be duplicated or arrive out of order. A delete closes a customer's current version;
    for any other entity, it removes the row. Rows whose parent is deleted move from Silver to the
    pending orphans, and are restored if the parent reappears.
    """
    run_in_parallel(
        lake.spark,
        [partial(_merge_latest_changes, lake, e, log, run) for e, log in logs.items()],
    )
    for tier in DEPENDENCY_TIERS:
        run_in_parallel(
            lake.spark,
            [partial(_apply_changes_to_silver, lake, entity) for entity in tier],
        )
    refresh_gold(lake, run, orders_can_leave=True)


def get_deleted_keys(log: DataFrame, entity: Entity) -> DataFrame:
    """Return the keys deleted from the source: those whose latest known operation is a delete."""
    changes_df = log.where(f"{entity.key} IS NOT NULL AND {_KNOWN_OP.condition}")
    latest_df = latest_per_key(
        changes_df.select(entity.key, *_LOG_ORDER), [entity.key], _LOG_ORDER
    )
    return latest_df.where(_IS_DELETE).select(entity.key)


def _merge_latest_changes(
    lake: Lake, entity: Entity, log: DataFrame, run: RunContext
) -> None:
    table = lake.last_changes(entity)
    rules = _log_rules(entity)
    order_by = [*_LOG_ORDER, "committed_at", entity.version, *entity.attributes]

    def process_batch(batch_df: DataFrame, marks: dict) -> None:
        lake.rejected_changes(entity).insert_missing(
            get_rejected_rows(batch_df, rules, run.today)
        )
        valid_df = valid_rows(batch_df, rules, run.today)
        table.upsert(
            get_rows_to_upsert(valid_df, table.read(), entity.key, order_by), marks
        )

    process_available_batches(
        log, table, lake.checkpoint(f"change_log_{entity.name}"), process_batch
    )


def _log_rules(entity: Entity) -> tuple[QualityRule, ...]:
    """Return the quality rules for CDC events.

    Every event needs a key, a log position, a commit time and a known operation. Deletes are exempt
    from the entity's other rules.
    """
    required_rules = required(entity.key, "log_position", "committed_at")
    payload_rules = (
        QualityRule(rule.reason, f"{_IS_DELETE} OR {rule.condition}")
        for rule in entity.rules
        if rule not in required_rules
    )
    return (*required_rules, _KNOWN_OP, *payload_rules)


def _apply_changes_to_silver(lake: Lake, entity: Entity) -> None:
    """Update a Silver table from new CDC events and from changes to its parent tables."""
    silver_snapshot = lake.silver(entity).snapshot()
    log_snapshot = lake.last_changes(entity).snapshot()
    marks = {
        p.entity.name: lake.silver(p.entity).snapshot().data_version
        for p in entity.parents
    }
    marks["log"] = log_snapshot.data_version
    if not silver_snapshot.has_marks(marks):
        lineage_expr = "concat('log position ', log_position) AS _source_file"
        changes_df = log_snapshot.changed_since(
            silver_snapshot.marks.get("log", 0)
        ).selectExpr("*", lineage_expr)
        if entity.keeps_history:
            _apply_scd2_changes(silver_snapshot, entity, changes_df, marks)
        else:
            _apply_scd1_changes(lake, silver_snapshot, entity, changes_df, marks)
    if entity.parents:
        quarantine_orphans(lake, entity)


def _apply_scd2_changes(
    snapshot: Snapshot, entity: Entity, changes_df: DataFrame, marks: dict
) -> None:
    """Apply changes as SCD Type 2.

    A change takes effect at its commit time or the current version's start, whichever is later.
    """
    history = get_scd2_history(entity)
    candidates_df = prefilter_with_bloom(snapshot.read(), changes_df, entity.key)
    current_df = materialize_if_expensive(candidates_df.where("is_current"))
    start_times_df = current_df.select(entity.key, "effective_from")
    effective_time = F.greatest("committed_at", "effective_from")
    events_df = changes_df.join(start_times_df, entity.key, "left").withColumn(
        entity.version, effective_time
    )
    versions_df = events_df.where(f"NOT {_IS_DELETE}").select(*entity.bronze_columns)
    update_dfs = history.advance(current_df, versions_df), history.close(
        current_df, events_df.where(_IS_DELETE)
    )
    snapshot.table.upsert(with_version_ids(snapshot, union_all(update_dfs)), marks)


def _apply_scd1_changes(
    lake: Lake, snapshot: Snapshot, entity: Entity, changes_df: DataFrame, marks: dict
) -> None:
    """Apply changes as SCD Type 1, checking foreign keys against the current parent tables.

    The check covers the changed keys and any rows whose parent was added or deleted.
    """
    parents = read_parents(lake, entity)
    dfs_to_check = [
        changes_df.selectExpr(*entity.bronze_columns, "op", "3 AS priority")
    ]
    for parent, parent_df in parents.items():
        parent_writes_df = (
            lake.silver(parent)
            .snapshot()
            .writes_since(snapshot.marks.get(parent.name, 0))
        )
        deleted_keys_df = materialize(
            get_rows_to_insert(
                parent_writes_df.select(parent.key), parent_df, [parent.key]
            )
        )
        orphans_df = filter_by_values(
            get_pending_orphans(snapshot),
            parent_writes_df.select(parent.key).distinct(),
        )
        dfs_to_check.append(
            orphans_df.selectExpr(*entity.bronze_columns, "2 AS priority")
        )
        dfs_to_check.append(
            snapshot.matching(deleted_keys_df).selectExpr(
                *entity.bronze_columns, "1 AS priority"
            )
        )
    candidates_df = materialize(union_all(dfs_to_check))
    latest_df = join_latest_with_stored(
        candidates_df, snapshot.read(), entity.key, ["priority"]
    )

    # Route each non-deleted key to the table or the pending orphans, and delete it from the other.
    is_accepted = f"NOT ({_IS_DELETE} OR {IS_ORPHAN})"
    outcomes_expr = f"""stack(2, 'accepted', nullif(NOT ({is_accepted}), false),
                            'orphan', nullif({_IS_DELETE} OR {is_accepted}, false))"""
    routed_df = flag_orphans(
        latest_df, entity, parents, drawn_from=candidates_df
    ).selectExpr("*", f"{outcomes_expr} AS (outcome, {DELETED})")
    may_exist = (
        f"if(outcome = 'accepted', {former(entity.key)} IS NOT NULL, {bool(parents)})"
    )
    routed_df = routed_df.where(f"{DELETED} IS NULL OR {may_exist}")
    routed_df = routed_df.select(
        *snapshot.table.columns, MISSING_PARENTS_COLUMN, DELETED, "outcome"
    )
    commit_by_outcome(snapshot, routed_df, snapshot.marks.get("orphans", []), marks)
