"""DuckDB SQL for extracts, landing files and Bronze tables."""

from tillwater.model import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPMENTS,
    Entity,
)

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?"
_CAST_RULES = {
    "int": (r"[+-]?\d+", "INTEGER"),
    "bigint": (r"[+-]?\d+", "BIGINT"),
    "decimal(12,2)": (r"[+-]?\d+(\.\d+)?", "DECIMAL(12,2)"),
    "timestamp_ntz": (_TIMESTAMP_PATTERN, "TIMESTAMP"),
    "date": (_TIMESTAMP_PATTERN, "DATE"),
}


def try_cast_sql(expr: str, sql_type: str) -> str:
    if sql_type == "string":
        return f"nullif({expr}, '')"
    pattern, target_type = _CAST_RULES[sql_type]
    return f"if(regexp_full_match({expr}, ' *{pattern} *'), TRY_CAST(trim({expr}) AS {target_type}), NULL)"


_LINES = r"""
    WITH split AS (
        SELECT *, [
            if(regexp_full_match(f, '".*"'), regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
        ] AS fields FROM landing_lines)
    SELECT *, line_no > 1 AND trim(line_text, ' ') != '' AS is_data
    FROM split
    LEFT JOIN (SELECT file_path, [lower(f) FOR f IN fields] AS header FROM split WHERE line_no = 1)
    USING (file_path)"""


def _loadable_lines_sql(entity: Entity, load_type_pattern: str) -> str:
    return f"""FROM ({_LINES}) WHERE is_data AND header = {list(entity.columns)}
               AND regexp_matches(file_path, '^landing/{entity.name}/({load_type_pattern})/')"""


def bronze(entity: Entity, load_type: str) -> str:
    select_exprs = (
        f"{try_cast_sql(f'fields[{position}]', sql_type)} AS {name}"
        for position, (name, sql_type) in enumerate(entity.columns.items(), start=1)
    )
    source_file_expr = (
        f"'{entity.name}_initial.csv'" if load_type == "initial" else "file_path"
    )
    return f"""SELECT {", ".join(select_exprs)}, TIMESTAMP '2026-01-01' AS _ingested_at,
                      {source_file_expr} AS _source_file {_loadable_lines_sql(entity, load_type)}"""


def csv_round_trip_sql(entity: Entity) -> str:
    """Return SQL for a source's rows after a CSV round trip (empty strings become null)."""
    select_exprs = (
        f"nullif({name}, '') AS {name}" if sql_type == "string" else name
        for name, sql_type in entity.columns.items()
    )
    return f"SELECT {', '.join(select_exprs)} FROM {entity.feed}"


INITIAL_CUSTOMERS = bronze(CUSTOMERS, "initial")
INITIAL_PRODUCTS = bronze(PRODUCTS, "initial")
INITIAL_ORDERS = bronze(ORDERS, "initial")
INITIAL_PAYMENTS = bronze(PAYMENTS, "initial")
INITIAL_SHIPMENTS = bronze(SHIPMENTS, "initial")
STREAMED_CUSTOMERS = bronze(CUSTOMERS, "incremental")
STREAMED_PRODUCTS = bronze(PRODUCTS, "incremental")
STREAMED_ORDERS = bronze(ORDERS, "incremental")
STREAMED_PAYMENTS = bronze(PAYMENTS, "incremental")
STREAMED_SHIPMENTS = bronze(SHIPMENTS, "incremental")
RELOADED_CUSTOMERS = csv_round_trip_sql(CUSTOMERS)

_EXPECTED_HEADERS = ", ".join(
    f"('{entity.name}', {list(entity.columns)})" for entity in ENTITIES
)

FILE_AUDIT = f"""
    SELECT file_path, source_name, coalesce(header = expected, false) AS header_ok,
           count(*) FILTER (is_data) AS data_lines,
           count(*) FILTER (line_no > 1 AND NOT is_data) AS blank_lines,
           count(*) FILTER (is_data AND len(fields) < len(header)) AS short_lines,
           count(*) FILTER (is_data AND len(fields) > len(header)) AS long_lines
    FROM ({_LINES}) LEFT JOIN (VALUES {_EXPECTED_HEADERS}) layouts(source_name, expected)
      ON starts_with(file_path, 'landing/' || source_name || '/')
    GROUP BY ALL"""

_LANDED_AT = r"""try_strptime(coalesce(
    nullif(regexp_extract(file_path, '_(\d{14})\.csv$', 1), ''),
    regexp_extract(file_path, '_(\d{14})_\d+\.csv$', 1)), '%Y%m%d%H%M%S')"""

REPEATED_FILES = f"""
    WITH held AS (
        SELECT *, count(*) OVER (PARTITION BY file_path) AS distinct_lines,
               dense_rank() OVER (ORDER BY {_LANDED_AT} NULLS FIRST, file_path) AS arrival
        FROM (SELECT DISTINCT file_path, line_text FROM ({_LINES}) WHERE is_data))
    SELECT b.file_path, a.file_path AS repeats_file, count(*) AS repeated_lines, b.distinct_lines
    FROM held a JOIN held b ON a.line_text = b.line_text AND a.arrival < b.arrival
    GROUP BY b.file_path, a.file_path, a.arrival, b.distinct_lines
    HAVING repeated_lines >= 0.9 * b.distinct_lines
    QUALIFY 1 = row_number() OVER (PARTITION BY b.file_path ORDER BY count(*) DESC, a.arrival)"""

ARCHIVED_FILES = f"""
    SELECT file_path, landed_at, action, if(action = 'archived', 0, lines) AS lines_in_landing,
           lines - lines_in_landing AS lines_in_archive, text_bytes
    FROM (SELECT *, {_LANDED_AT} AS landed_at,
                 CASE WHEN NOT (header_ok AND split_part(file_path, '/', 3) = 'incremental')
                      THEN 'not_loaded' WHEN landed_at IS NULL THEN 'undated'
                      WHEN landed_at < '2025-12-18' THEN 'archived' ELSE 'recent' END AS action
          FROM ({FILE_AUDIT}))
    JOIN (SELECT file_path, count(*) AS lines, sum(strlen(line_text))::BIGINT AS text_bytes
          FROM landing_lines GROUP BY file_path) USING (file_path)"""

CAST_FAILURES = " UNION ALL ".join(
    f"""SELECT '{entity.name}' AS source_name, '{name}' AS column_name,
               count(*) FILTER (raw IS NULL) AS empty_fields, count(value) AS typed_fields,
               count(raw) FILTER (value IS NULL) AS failed_fields,
               min(raw) FILTER (value IS NULL) AS first_bad_value
        FROM (SELECT nullif(fields[{position}], '') AS raw, {try_cast_sql("raw", sql_type)} AS value
              {_loadable_lines_sql(entity, "initial|incremental")})"""
    for entity in ENTITIES
    for position, (name, sql_type) in enumerate(entity.columns.items(), start=1)
    if sql_type != "string"
)

_COLUMNS_BY_HEADER_NAME = ", ".join(
    try_cast_sql(f"fields[list_position(header, '{name}')]", sql_type) + f" AS {name}"
    for name, sql_type in ORDERS.columns.items()
)

ORDERS_BY_HEADER_NAME = f"""
    SELECT file_path, line_no, {_COLUMNS_BY_HEADER_NAME},
           header IS DISTINCT FROM {list(ORDERS.columns)} AS header_drift
    FROM ({_LINES}) WHERE is_data AND starts_with(file_path, 'landing/orders/')"""

EXTRACT_STATE = f"""
    SELECT source_name,
           EXISTS (FROM etl_control c WHERE source_table = source_name AND c.is_active)
               AS is_active,
           {try_cast_sql("recorded", "timestamp_ntz")} AS file_watermark,
           coalesce(file_watermark,
                    (SELECT min(last_watermark) FROM etl_control c
                     WHERE source_table = source_name AND c.is_active),
                    TIMESTAMP '1900-01-01') AS extract_watermark
    FROM (VALUES {_EXPECTED_HEADERS}) layouts(source_name, expected)
    LEFT JOIN (SELECT file_path, TRY_CAST(json_text AS JSON) ->> 'watermark' AS recorded
               FROM watermark_files)
      ON file_path = 'control/watermark/' || source_name || '.json'"""

_TIME_COLUMNS = [
    (entity, name)
    for entity in ENTITIES
    for name, sql_type in entity.columns.items()
    if sql_type == "timestamp_ntz"
]
_SOURCE_TIMESTAMPS = " UNION ALL ".join(
    f"SELECT '{e.name}' AS source_table, '{name}' AS watermark_column, {name} AS ts FROM {e.feed}"
    for e, name in _TIME_COLUMNS
)
_ACTIVE_SOURCES = f"""
    SELECT source_table, min(watermark_column) AS watermark_column FROM etl_control
    WHERE is_active AND source_table || '.' || watermark_column
          IN {tuple(f"{entity.name}.{name}" for entity, name in _TIME_COLUMNS)}
    GROUP BY ALL"""

FULL_EXTRACTS = f"""
    SELECT source_table, watermark_column, source_table || '_initial.csv' AS file_name,
           count(times.source_table) AS rows_landed, max(ts) AS new_watermark
    FROM ({_ACTIVE_SOURCES}) LEFT JOIN ({_SOURCE_TIMESTAMPS}) times USING (source_table, watermark_column)
    GROUP BY ALL"""

INCREMENTAL_EXTRACTS = f"""
    SELECT source_table, watermark_column, old_watermark,
           source_table || '_20260101000000.csv' AS file_name,
           count(copied) AS rows_landed, coalesce(max(copied), old_watermark) AS new_watermark
    FROM (SELECT *, extract_watermark AS old_watermark,
                 if(ts > extract_watermark AND ts <= '2026-01-01', ts, NULL) AS copied
          FROM ({_ACTIVE_SOURCES}) JOIN ({EXTRACT_STATE}) ON source_name = source_table
          LEFT JOIN ({_SOURCE_TIMESTAMPS}) USING (source_table, watermark_column))
    GROUP BY source_table, watermark_column, old_watermark"""
