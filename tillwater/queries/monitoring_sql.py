"""DuckDB SQL for the exact (non-approximate) feed monitoring reports."""

from string import ascii_lowercase, ascii_uppercase

from tillwater.queries.silver_sql import (
    FAILURE_CONDITIONS,
    FEEDS,
    KEYS,
    LATEST,
    SILVER,
    VALID,
    union_over_sources,
)
from tillwater.reports.feeds import LABEL_COLUMNS


def _rule_counts_sql(source: str, reason: str) -> str:
    rules = FAILURE_CONDITIONS[source]
    other_failures = " OR ".join(
        f"({condition}) IS TRUE" for name, condition in rules.items() if name != reason
    )
    return f"""SELECT '{source}' AS source_name, '{reason}' AS rule_name, count(*) AS total_rows,
                      count(*) FILTER ({rules[reason]}) AS failed_rows,
                      count(*) FILTER (({rules[reason]}) AND NOT ({other_failures})) AS sole_failures
               FROM {FEEDS[source]}"""


RULE_SCORECARD = " UNION ALL ".join(
    _rule_counts_sql(source, reason)
    for source, rules in FAILURE_CONDITIONS.items()
    for reason in rules
)

LAYER_COUNTS = union_over_sources(
    """SELECT '{source}' AS source_name, bronze AS bronze_rows, bronze - valid AS rejected_rows,
              valid - kept AS superseded_rows, kept - silver AS orphan_rows, silver AS silver_rows
       FROM (SELECT (SELECT count(*) FROM {feed}) AS bronze,
                    (SELECT count(*) FROM ({valid})) AS valid,
                    (SELECT count(*) FROM ({kept})) AS kept,
                    (SELECT count(*) FROM ({silver})) AS silver)""",
    valid=VALID,
    kept=LATEST | {"customers": VALID["customers"]},
    silver=SILVER,
)

DUPLICATE_KEYS = union_over_sources("""
    WITH contents AS (SELECT DISTINCT * EXCLUDE (_ingested_at, _source_file) FROM {feed})
    SELECT '{source}' AS source_name, count(*) AS total_rows,
           count(*) - count({key}) AS null_key_rows, count(DISTINCT {key}) AS distinct_keys,
           count(*) - (SELECT count(*) FROM contents) AS redelivered_rows,
           (SELECT count(*) FROM (
               SELECT 1 FROM contents WHERE {key} IS NOT NULL AND {time} IS NOT NULL
               GROUP BY {key}, {time} HAVING count(*) > 1)) AS conflicting_versions
    FROM {feed}""")

HOT_JOIN_KEYS = " UNION ALL ".join(
    f"""(SELECT '{source}.{key}' AS join_key,
                (row_number() OVER (ORDER BY count(*) DESC, {key}::VARCHAR))::INT AS key_rank,
                {key}::VARCHAR AS key_value, count(*) AS key_rows,
                count(*) / (SELECT count(*) FROM {FEEDS[source]}) AS row_share
         FROM {FEEDS[source]} WHERE {key} IS NOT NULL GROUP BY {key} QUALIFY key_rank <= 10)"""
    for source, key in (
        ("orders", "customer_id"),
        ("orders", "product_id"),
        ("payments", "order_id"),
        ("shipments", "order_id"),
    )
)

ROWS_BEHIND_WATERMARK = union_over_sources("""
    SELECT '{source}' AS source_name, {key}::VARCHAR AS business_key, {time} AS version_ts,
           _ingested_at,
           max({time}) FILTER ({time} <= _ingested_at) OVER (
               ORDER BY _ingested_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS watermark_before
    FROM {feed} QUALIFY {time} <= watermark_before""")

DAILY_FRESHNESS = union_over_sources("""
    WITH days AS (
        SELECT unnest(generate_series(
            min(_ingested_at)::DATE, max(_ingested_at)::DATE, INTERVAL 1 DAY))::DATE AS ingest_date
        FROM {feed}),
    daily AS (
        SELECT ingest_date, count(_ingested_at) AS rows_ingested,
               max(max({time}) FILTER ({time} <= _ingested_at)) OVER (ORDER BY ingest_date)
                   AS newest_version_ts
        FROM days LEFT JOIN {feed} ON _ingested_at::DATE = ingest_date GROUP BY ingest_date)
    SELECT '{source}' AS source_name, *,
           (epoch_us((ingest_date + 1)::TIMESTAMP) - epoch_us(newest_version_ts)) // 1000000
               AS age_seconds
    FROM daily""")

LOOKBACK_COVERAGE = f"""
    SELECT source_name, lookback_hours, count(version_ts) AS late_rows,
           count(*) FILTER (version_ts > watermark_before - to_hours(lookback_hours)) AS caught_rows
    FROM (SELECT source_name, unnest([0, 1, 24, 72, 168, 720]) AS lookback_hours
          FROM unnest({list(FEEDS)}) sources(source_name))
    LEFT JOIN ({ROWS_BEHIND_WATERMARK}) USING (source_name)
    GROUP BY ALL"""

VOLUME_ANOMALIES = f"""
    WITH loads AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY ingest_date) AS load_no
        FROM ({DAILY_FRESHNESS}) WHERE rows_ingested > 0),
    days AS (
        SELECT source_name, ingest_date, coalesce(rows_ingested, 0) AS rows_ingested,
               (SELECT count(*) FROM loads e WHERE e.source_name = sources.source_name
                AND e.ingest_date < calendar.ingest_date) AS earlier
        FROM unnest({list(FEEDS)}) sources(source_name)
        JOIN (SELECT unnest(generate_series(min(ingest_date),
                  greatest(max(ingest_date), DATE '2025-12-31'), INTERVAL 1 DAY))::DATE ingest_date
              FROM loads) calendar ON true
        LEFT JOIN loads USING (source_name, ingest_date))
    SELECT d.source_name, d.ingest_date, d.rows_ingested, median(e.rows_ingested) AS usual_rows,
           CASE WHEN d.rows_ingested = 0 THEN 'no load'
                WHEN d.rows_ingested < usual_rows THEN 'low volume' ELSE 'high volume' END AS alert
    FROM days d LEFT JOIN loads e
      ON e.source_name = d.source_name AND load_no BETWEEN greatest(earlier - 27, 2) AND earlier
    GROUP BY d.source_name, d.ingest_date, d.rows_ingested
    HAVING d.rows_ingested = 0 OR d.rows_ingested NOT BETWEEN usual_rows / 2 AND usual_rows * 2"""


def _normalize_text_sql(expr: str) -> str:
    return f"translate(trim({expr}::VARCHAR, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


SPELLING_VARIANTS = " UNION ALL ".join(
    f"""(SELECT '{source}' AS source_name, '{column}' AS column_name, {column} AS variant,
                count(*) AS variant_rows,
                first({column}) OVER (PARTITION BY {_normalize_text_sql(column)}
                                      ORDER BY count(*) DESC, {column}) AS usual_spelling
         FROM {FEEDS[source]} GROUP BY {column} QUALIFY {column} != usual_spelling)"""
    for source, columns in LABEL_COLUMNS.items()
    for column in columns
)

_FOREIGN_KEYS = (
    ("orders", "customers", "customer_id"),
    ("orders", "products", "product_id"),
    ("payments", "orders", "order_id"),
    ("shipments", "orders", "order_id"),
)

ORPHAN_CAUSES = " UNION ALL ".join(
    f"""SELECT '{source}' AS source_name, {KEYS[source]} AS business_key,
               '{parent}' AS parent_source, {key}::VARCHAR AS parent_key,
               CASE WHEN {key} IN (SELECT {key} FROM ({VALID[parent]})) THEN 'parent is an orphan'
                    WHEN {key} IN (SELECT {key} FROM {FEEDS[parent]}) THEN 'parent was rejected'
                    WHEN suggested_key IS NOT NULL THEN 'key is misspelled'
                    ELSE 'parent never arrived' END AS cause, suggested_key
        FROM (SELECT *, (SELECT min(p.{key})::VARCHAR FROM ({SILVER[parent]}) p
                         WHERE {_normalize_text_sql(f"p.{key}")} = {_normalize_text_sql(f"c.{key}")}) AS suggested_key
              FROM ({LATEST[source]}) c ANTI JOIN ({SILVER[parent]}) USING ({key}))"""
    for source, parent, key in _FOREIGN_KEYS
)

ORPHAN_WAIT_TIMES = " UNION ALL ".join(
    f"""(SELECT '{source}' AS source_name, '{parent}' AS parent_source,
                CASE WHEN days IS NULL THEN 'still waiting' WHEN days > 30 THEN 'longer'
                     WHEN days > 7 THEN 'up to thirty days' WHEN days > 1 THEN 'up to a week'
                     WHEN days > 0 THEN 'up to a day' ELSE 'not at all' END AS waited,
                count(*) AS row_count
         FROM (SELECT (SELECT epoch_us(min(p._ingested_at)) - epoch_us(c._ingested_at)
                       FROM ({VALID[parent]}) p WHERE p.{key} = c.{key}) / 86400e6 AS days
               FROM ({VALID[source]}) c)
         GROUP BY ALL)""" for source, parent, key in _FOREIGN_KEYS
)

FILE_QUALITY = union_over_sources(
    """SELECT '{source}' AS source_name, _source_file, min(_ingested_at) AS first_ingested_at,
              count(*) AS total_rows, count(*) FILTER ({broken}) AS invalid_rows,
              count(*) FILTER (copy_no > 1) AS repeated_rows
       FROM (SELECT *, row_number() OVER (PARTITION BY {key}, {time}, {attributes}
                                          ORDER BY _ingested_at, _source_file) AS copy_no
             FROM {feed})
       GROUP BY _source_file""",
    broken={
        source: " OR ".join(rules.values())
        for source, rules in FAILURE_CONDITIONS.items()
    },
)
