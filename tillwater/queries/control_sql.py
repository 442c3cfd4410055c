"""DuckDB SQL for the control tables and their watermarks."""

from tillwater.queries.ingest_sql import EXTRACT_STATE, INCREMENTAL_EXTRACTS
from tillwater.queries.silver_sql import (
    FEEDS,
    SILVER,
    TIME_COLUMNS,
    at_first_run,
    union_over_sources,
    split_at_cutoff,
)

SILVER_TIME_COLUMNS = TIME_COLUMNS | {"customers": "effective_from"}
SERVING_WATERMARKS = {
    source: f"""(SELECT coalesce(min(coalesce(last_watermark, '1900-01-01')), '1900-01-01')
                 FROM run_control WHERE source_name = '{source}')"""
    for source in FEEDS
}


def max_timestamps_sql(silver_queries: dict[str, str]) -> str:
    return union_over_sources(
        "SELECT '{source}' AS source_name, max({time}) AS newest FROM ({table})",
        time=SILVER_TIME_COLUMNS,
        table=silver_queries,
    )


_SEED = union_over_sources(
    """SELECT '{source}' AS source_name, '{time}' AS watermark_column,
              TIMESTAMP '1900-01-01' AS last_watermark, 'SUCCESS' AS status""",
    time=SILVER_TIME_COLUMNS,
)

SEEDED_TABLES = f"""
    SELECT 'empty' AS start_state, * FROM ({_SEED})
    UNION ALL SELECT 'existing', * FROM run_control
    UNION ALL SELECT 'existing', * FROM ({_SEED}) ANTI JOIN run_control USING (source_name)"""

CONTROL_AFTER_TWO_ADVANCES = split_at_cutoff(f"""
    SELECT * EXCLUDE (moves_first, moves_again) FROM (
        SELECT c.source_name, c.watermark_column,
               a.newest > coalesce(c.last_watermark, '1900-01-01') AS moves_first,
               if(moves_first, a.newest, c.last_watermark) AS first_watermark,
               if(moves_first, 'SUCCESS', c.status) AS first_status,
               b.newest > coalesce(first_watermark, '1900-01-01') AS moves_again,
               if(moves_again, b.newest, first_watermark) AS last_watermark,
               if(moves_again, 'SUCCESS', first_status) AS status
        FROM run_control c
        LEFT JOIN ({at_first_run(max_timestamps_sql(SILVER))}) a ON a.source_name = c.source_name
        LEFT JOIN ({max_timestamps_sql(SILVER)}) b ON b.source_name = c.source_name)""")

_SERVING_STATE = union_over_sources(
    """SELECT '{source}' AS source_name, {served} AS run_watermark,
              (SELECT min(status) FROM run_control WHERE source_name = '{source}') AS status""",
    served=SERVING_WATERMARKS,
)

EFFECTIVE_WATERMARKS = (
    f"FROM ({EXTRACT_STATE}) JOIN ({_SERVING_STATE}) USING (source_name)"
)

CONTROL_AFTER_EXTRACT = f"""
    SELECT (row_number() OVER (
               ORDER BY c.source_name NULLS FIRST, c.watermark_column NULLS FIRST,
                        last_watermark NULLS FIRST, status NULLS FIRST))::INT AS report_row,
           c.*, coalesce(new_watermark, s.extract_watermark) AS extract_watermark
    FROM run_control c
    LEFT JOIN ({INCREMENTAL_EXTRACTS}) ON source_table = c.source_name
    LEFT JOIN ({EXTRACT_STATE}) s ON s.source_name = c.source_name"""

BACKLOG = union_over_sources(
    """SELECT '{source}' AS source_name, {served} AS last_watermark, count(*) AS changed_rows,
              max({time}) AS new_watermark FROM ({table}) WHERE {time} > {served}""",
    time=SILVER_TIME_COLUMNS,
    table=SILVER,
    served=SERVING_WATERMARKS,
)
