"""DuckDB SQL for the results of end-to-end pipeline runs."""

from tillwater.model import ENTITIES, Entity
from tillwater.queries.control_sql import max_timestamps_sql
from tillwater.queries.gold_sql import FIRST_RUN_FACT, SALES_FACT, refreshed_fact_sql
from tillwater.queries.ingest_sql import csv_round_trip_sql, bronze
from tillwater.queries.silver_sql import (
    KEYS,
    MERGED_BY_SOURCE,
    SILVER,
    at_first_run,
    union_over_sources,
    over,
    split_at_cutoff,
)

FACT_FROM_INITIAL_FILES = over(
    SALES_FACT, {e.feed: bronze(e, "initial") for e in ENTITIES}
)

FACT_AFTER_INCREMENTAL_FILES = over(
    over(
        refreshed_fact_sql("2025-12-02"),
        {
            e.feed: f"FROM first_{e.feed} UNION ALL ({bronze(e, 'incremental')})"
            for e in ENTITIES
        },
    ),
    {f"first_{e.feed}": f"FROM {e.feed}" for e in ENTITIES},
)


def _extract_sql(entity: Entity, upper_bound: str) -> str:
    return f"""
        SELECT *, if({entity.version} <= '2025-11-01', '2025-11-01', '2026-01-01')::TIMESTAMP
                      AS _ingested_at, 'extract' AS _source_file
        FROM ({csv_round_trip_sql(entity)})
        WHERE {entity.version} > '1900-01-01' AND {entity.version} <= '{upper_bound}'"""


def _after_two_extracts_sql(sql: str) -> str:
    second_run_sql = over(
        sql, {e.feed: _extract_sql(e, "2026-01-01") for e in ENTITIES}
    )
    return over(
        second_run_sql,
        {f"first_{e.feed}": _extract_sql(e, "2025-11-01") for e in ENTITIES},
    )


SERVED_AFTER_TWO_RUNS = _after_two_extracts_sql(refreshed_fact_sql("2025-11-01"))

_BRONZE_ROWS = union_over_sources(
    "SELECT '{source}' AS source_name, count(*) AS bronze_rows FROM {feed}"
)


def _phase_sql(
    phase: str, watermarks_sql: str, bronze_counts_sql: str, served_sql: str
) -> str:
    return f"""(
        WITH served AS MATERIALIZED ({served_sql})
        SELECT '{phase}' AS phase, source_name,
               coalesce(newest, TIMESTAMP '1900-01-01') AS last_watermark, bronze_rows,
               (SELECT count(*) FROM served) AS served_rows,
               (SELECT coalesce(sum(total_paid), 0)::DECIMAL(32,2) FROM served) AS served_paid
        FROM ({watermarks_sql}) JOIN ({bronze_counts_sql}) USING (source_name))"""


_FIRST_WATERMARKS = at_first_run(max_timestamps_sql(SILVER))

RECOVERY_PHASES = _after_two_extracts_sql(
    " UNION ALL ".join(
        [
            _phase_sql(
                "first_run",
                _FIRST_WATERMARKS,
                at_first_run(_BRONZE_ROWS),
                FIRST_RUN_FACT,
            ),
            _phase_sql("failed", _FIRST_WATERMARKS, _BRONZE_ROWS, FIRST_RUN_FACT),
            _phase_sql(
                "retried",
                max_timestamps_sql(MERGED_BY_SOURCE),
                _BRONZE_ROWS,
                refreshed_fact_sql("2025-11-01"),
            ),
        ]
    )
)

_REMAINING_FEEDS = {
    e.feed: f"FROM {e.feed} WHERE _ingested_at::DATE NOT IN ('2025-06-10', '2025-12-01')"
    for e in ENTITIES
}


def _rebuild_diff_sql(table_name: str, before_sql: str, after_sql: str) -> str:
    def group_by_key_sql(rows_sql: str) -> str:
        return f"""SELECT {KEYS.get(table_name, "order_id")}::VARCHAR AS business_key,
                          list_sort(list(content::VARCHAR)) AS contents
                   FROM (SELECT COLUMNS('^[^_].*') FROM ({rows_sql})) content GROUP BY ALL"""

    return f"""
        SELECT '{table_name}' AS table_name, business_key,
               CASE WHEN a.contents IS NULL THEN 'added' WHEN b.contents IS NULL THEN 'removed'
                    ELSE 'changed' END AS change_type,
               coalesce(len(a.contents), 0) AS rows_before,
               coalesce(len(b.contents), 0) AS rows_after
        FROM ({group_by_key_sql(split_at_cutoff(before_sql))}) a
        FULL JOIN ({group_by_key_sql(over(after_sql, _REMAINING_FEEDS))}) b USING (business_key)
        WHERE a.contents IS DISTINCT FROM b.contents"""


KEYS_CHANGED_BY_REBUILD = " UNION ALL ".join(
    [
        *(
            _rebuild_diff_sql(source, MERGED_BY_SOURCE[source], SILVER[source])
            for source in SILVER
        ),
        _rebuild_diff_sql("sales", refreshed_fact_sql("2025-11-01"), SALES_FACT),
    ]
)
