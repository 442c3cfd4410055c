"""DuckDB SQL for the final state of streaming jobs that have no batch equivalent."""

from tillwater.queries.gold_sql import SALES_FACT
from tillwater.queries.silver_sql import (
    ATTRIBUTES,
    FAILURE_CONDITIONS,
    FEEDS,
    HAS_PARENTS,
    KEYS,
    LATEST,
    TIME_COLUMNS,
    VALID,
    latest,
    over,
)

RESTART_PHASES = """
    WITH early AS (FROM payment_feed WHERE _ingested_at < '2025-11-01'),
    late AS (FROM payment_feed WHERE _ingested_at >= '2025-11-01'),
    appended AS (
        SELECT 1 AS added_in, amount FROM early
        UNION ALL SELECT 3, amount FROM late
        UNION ALL SELECT 4, amount FROM payment_feed)
    SELECT phase, count(*) FILTER (added_in = run) AS rows_added, count(added_in) AS table_rows,
           coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount_sum
    FROM (VALUES (1, 'first'), (2, 'rerun'), (3, 'resumed'), (4, 'fresh_checkpoint')) t(run, phase)
    LEFT JOIN appended ON added_in <= run
    GROUP BY phase"""

LATEST_ACCEPTED_ORDERS = latest(
    "orders", f"FROM ({VALID['orders']}) WHERE {HAS_PARENTS}"
)

DAILY_ORDER_QUALITY = f"""
    SELECT _ingested_at::DATE AS ingest_date, count(*) AS total_rows,
           count(*) FILTER ({" OR ".join(FAILURE_CONDITIONS["orders"].values())}) AS invalid_rows,
           count(*) FILTER (_ingested_at > updated_at + INTERVAL 48 HOUR) AS late_rows,
           count(*) FILTER (updated_at > _ingested_at) AS future_rows,
           invalid_rows / total_rows AS invalid_share
    FROM order_feed GROUP BY ingest_date"""


def _rows_after_change_log_sql(source: str) -> str:
    """Build SQL for each non-deleted key's latest valid CDC entry, or else its latest feed row."""
    key, attributes = KEYS[source], ATTRIBUTES[source]
    sort_columns = f"log_position, _ingested_at, op, committed_at, {TIME_COLUMNS[source]}, {attributes}".split(
        ", "
    )
    latest_changes_sql = f"""
        FROM {FEEDS[source].replace("_feed", "_changes")}
        WHERE {key} IS NOT NULL AND (op = 'DELETE' OR op IN ('INSERT', 'UPDATE')
              AND ({" OR ".join(FAILURE_CONDITIONS[source].values())}) IS NOT TRUE)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {key} ORDER BY {", ".join(f"{column} DESC NULLS LAST" for column in sort_columns)})"""
    upserts_sql = "FROM deciding WHERE op != 'DELETE'"
    if source == "customers":
        is_unchanged = " AND ".join(
            f"n.{name} IS NOT DISTINCT FROM o.{name}" for name in attributes.split(", ")
        )
        effective_from = (
            f"if({is_unchanged}, o.updated_at, greatest(committed_at, o.updated_at))"
        )
        upserts_sql = f"""SELECT n.* REPLACE ({effective_from} AS updated_at)
                     FROM ({upserts_sql}) n LEFT JOIN fed o ON o.{key} = n.{key}"""
    return f"""
        WITH deciding AS ({latest_changes_sql}), fed AS ({LATEST[source]})
        FROM fed ANTI JOIN deciding USING ({key}) UNION ALL BY NAME
        SELECT * EXCLUDE (log_position, op, committed_at) FROM ({upserts_sql})"""


FACT_AFTER_CHANGE_LOG = over(
    SALES_FACT, {FEEDS[source]: _rows_after_change_log_sql(source) for source in FEEDS}
)
