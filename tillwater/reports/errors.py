"""Reports for triaging rejected and orphaned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.compare import normalize_text
from tillwater.model import ENTITIES, Entity
from tillwater.operators.joins import skew_safe_join
from tillwater.operators.parents import build_orphan_errors
from tillwater.operators.quality import build_pass_condition
from tillwater.plans.lake import Lake
from tillwater.plans.silver import get_pending_orphans
from tillwater.plans.view import SilverView
from tillwater.runtime import (
    fits_broadcast_threshold,
    materialize_if_expensive,
    union_all,
)


def rule_failures(lake: Lake, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Union the rejected rows of the given sources, with their keys and rejection reasons."""

    def read_rejects(entity: Entity) -> DataFrame:
        rejects = lake.rejects(entity).read()
        return rejects.selectExpr(
            f"'{entity.name}' AS source_name",
            "dq_record_id",
            f"CAST({entity.key} AS string) AS business_key",
            "dq_reason",
            "error_type",
        )

    return union_all(map(read_rejects, entities))


def orphan_resolution(lake: Lake) -> DataFrame:
    """Report whether each logged orphan's key has reached Silver and whether its error persists.

    Silver is the streamed side of a hash join, so no task has to buffer or sort a Silver partition.
    """

    def locate_orphans(entity: Entity) -> DataFrame:
        key = entity.key
        silver = lake.silver(entity).snapshot()
        logged_orphans = lake.orphans(entity).read().select(key, "error_reason")
        build_side = logged_orphans.hint(
            "broadcast" if fits_broadcast_threshold(logged_orphans) else "shuffle_hash"
        )
        rows_by_location = {
            "errors": logged_orphans,
            "silver": silver.read().join(build_side, key),
            "waiting": build_orphan_errors(get_pending_orphans(silver)),
        }
        select_exprs = (
            f"'{entity.name}' AS source_name",
            f"{key} AS business_key",
            "error_reason",
        )
        return union_all(
            df.selectExpr(*select_exprs, f"'{location}' AS place")
            for location, df in rows_by_location.items()
        )

    locations = union_all(
        locate_orphans(entity) for entity in ENTITIES if entity.parents
    )
    statuses = locations.groupBy("source_name", "business_key", "error_reason").agg(
        F.expr("count_if(place = 'errors') > 0 AS logged"),
        F.expr("count_if(place = 'silver') > 0 AS in_silver"),
        F.expr("count_if(place = 'waiting') > 0 AS still_orphan"),
    )
    return statuses.where("logged").drop("logged")


def orphan_causes(view: SilverView) -> DataFrame:
    """Classify why each orphan's parent is missing and suggest the intended key where possible."""

    def classify_orphans(entity: Entity, parent: Entity) -> DataFrame:
        key, parent_keys = parent.key, view.keys(parent)
        normalized_key_sql = f"{normalize_text(key)} AS spelling"
        unmatched = skew_safe_join(
            view.latest(entity), parent_keys, key, "left_anti", like=view.feeds[entity]
        )
        orphans = materialize_if_expensive(
            unmatched.selectExpr(entity.key, key, normalized_key_sql)
        )

        has_valid_row = F.expr(
            f"any({build_pass_condition(parent.rules, view.today)}) AS has_valid_row"
        )
        ingested_parents = view.feeds[parent].groupBy(key).agg(has_valid_row)
        normalized_keys = parent_keys.groupBy(F.expr(normalized_key_sql)).agg(
            F.expr(f"min({key}) AS similar")
        )
        joined = skew_safe_join(
            skew_safe_join(orphans, ingested_parents, key),
            normalized_keys,
            "spelling",
            like=orphans,
        )
        return joined.selectExpr(
            f"'{entity.name}' AS source_name",
            f"{entity.key} AS business_key",
            f"'{parent.name}' AS parent_source",
            f"CAST({key} AS string) AS parent_key",
            """CASE WHEN has_valid_row THEN 'parent is an orphan'
                    WHEN NOT has_valid_row THEN 'parent was rejected'
                    WHEN similar IS NOT NULL THEN 'key is misspelled'
                    ELSE 'parent never arrived' END AS cause""",
            "CAST(similar AS string) AS suggested_key",
        )

    return union_all(
        classify_orphans(e, parent.entity) for e in ENTITIES for parent in e.parents
    )


def parent_waits(view: SilverView) -> DataFrame:
    """Count valid rows by how long they waited for their parent's first valid row to be ingested.

    Use this to decide how old an orphan can get before it needs investigation.
    """

    def bucket_wait_times(entity: Entity, parent: Entity) -> DataFrame:
        parent_arrivals = (
            view.valid(parent)
            .groupBy(parent.key)
            .agg(F.expr("min(_ingested_at) AS known_at"))
        )
        joined = skew_safe_join(view.valid(entity), parent_arrivals, parent.key)
        return joined.selectExpr(
            f"'{entity.name}' AS source_name",
            f"'{parent.name}' AS parent_source",
            """CASE WHEN known_at IS NULL THEN 'still waiting'
                    WHEN known_at <= _ingested_at THEN 'not at all'
                    WHEN known_at - _ingested_at <= INTERVAL 1 DAY THEN 'up to a day'
                    WHEN known_at - _ingested_at <= INTERVAL 7 DAYS THEN 'up to a week'
                    WHEN known_at - _ingested_at <= INTERVAL 30 DAYS THEN 'up to thirty days'
                    ELSE 'longer' END AS waited""",
        )

    wait_buckets = union_all(
        bucket_wait_times(e, parent.entity) for e in ENTITIES for parent in e.parents
    )
    return wait_buckets.groupBy(wait_buckets.columns).agg(
        F.expr("count(*) AS row_count")
    )
