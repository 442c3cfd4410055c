"""Ingestion with schema evolution, for files that the strict Bronze load would reject.

Each delivery's schema takes its column names from the header and infers types from the values.
Every distinct schema is registered with a version number, starting at 1 for the declared schema,
and every row records its schema version. Bronze and Silver contain the columns of all versions:

* a new column, regardless of its name, becomes a string field of the ``added`` struct;
* a column missing from a delivery is null in that delivery's rows;
* a numeric or date column is widened when most of a delivery's parseable values require it.

ID columns keep their types and no column falls back to string, so malformed values don't change a
table's schema. Parquet readers widen types on read, so existing data is never rewritten. If a value
can't be stored losslessly, its whole raw line is also saved in ``_rescued_line``.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.literals import quote_identifier, quoted, timestamp_literal
from tillwater.functions.parsing import field_at, parse
from tillwater.model import AUDIT_COLUMNS, DEPENDENCY_TIERS, Columns, Entity, RunContext
from tillwater.operators.joins import skew_safe_join
from tillwater.plans.lake import Lake
from tillwater.plans.silver import merge_source, quarantine_orphans, quarantine_rejects
from tillwater.runtime import run_in_parallel, materialize, small_frame
from tillwater.sources.landing import INCREMENTAL, LandingFolder, with_line_order
from tillwater.sources.streams import process_available_batches
from tillwater.sources.table import Table

ADDED_STRUCT_COLUMN = "added"

# Allowed type widenings, from narrowest to widest.
_WIDER_TYPES = {
    "int": ("bigint", "decimal(38,6)"),
    "decimal(12,2)": ("decimal(38,6)",),
    "date": ("timestamp_ntz",),
}
_LINEAGE_COLUMNS = AUDIT_COLUMNS | {"_schema_version": "int", "_rescued_line": "string"}
_SCHEMA_JSON_TYPE = "array<struct<name: string, type: string>>"


def ingest_evolving(lake: Lake, entity: Entity, run: RunContext) -> None:
    """Append each newly landed file to Bronze exactly once, evolving the schema as needed."""
    folder = lake.landing(entity, INCREMENTAL)

    def append_batch(batch_df: DataFrame, marks: dict) -> None:
        # Line numbers depend on how the batch is read, so materialize them before they are reused.
        lines_df = materialize(with_line_order(batch_df))
        records_df = _parse_records(lines_df, entity, folder)
        schemas_df = materialize(_infer_delivery_schemas(records_df, entity))
        registry = get_schema_registry(lake, entity)
        _register_schemas(registry, entity, schemas_df)
        columns = _widen_columns(entity, get_evolved_columns(lake, entity), schemas_df)

        versions_df = materialize(
            skew_safe_join(schemas_df, registry.read(), "schema").drop("schema")
        )
        typed_df = _cast_by_name(
            skew_safe_join(records_df, versions_df, "delivery"), entity, columns, run
        )
        _get_bronze_table(lake, entity, columns).append(
            typed_df, marks | {"columns": columns}
        )

    checkpoint = lake.checkpoint(f"evolving_{entity.name}")
    process_available_batches(
        folder.line_stream(entity.columns),
        get_evolving_table(lake, entity),
        checkpoint,
        append_batch,
    )


def refresh_evolving_silver(lake: Lake, run: RunContext) -> None:
    """Apply the standard quality rules and Silver merges to every source, parent tables first."""

    def refresh_entity(entity: Entity) -> None:
        merge_source(lake, entity, run)
        quarantine_rejects(lake, entity, run)
        if entity.parents:
            quarantine_orphans(lake, entity)

    for tier in DEPENDENCY_TIERS:
        run_in_parallel(
            lake.spark,
            [
                partial(refresh_entity, get_evolved_entity(lake, entity))
                for entity in tier
            ],
        )


def get_evolved_entity(lake: Lake, entity: Entity) -> Entity:
    """Return a copy of ``entity`` with the evolved schema and separate Silver and error tables."""
    return replace(
        entity,
        name=f"evolving_{entity.name}",
        silver_table=f"evolving_{entity.silver_table}",
        columns=_stored_columns(entity, get_evolved_columns(lake, entity)),
        parents=tuple(
            replace(p, entity=get_evolved_entity(lake, p.entity))
            for p in entity.parents
        ),
    )


def get_evolved_columns(lake: Lake, entity: Entity) -> Columns:
    """Return the declared columns with their widest types so far, followed by the added columns."""
    return (
        _get_bronze_table(lake, entity, entity.columns)
        .snapshot()
        .marks.get("columns", entity.columns)
    )


def get_evolving_table(lake: Lake, entity: Entity) -> Table:
    """Return the source's Bronze table, with its evolved schema and lineage columns."""
    return _get_bronze_table(lake, entity, get_evolved_columns(lake, entity))


def get_schema_registry(lake: Lake, entity: Entity) -> Table:
    """Return the table mapping each ``schema`` (a JSON list of names and types) to its version."""
    return lake.table(
        f"control/schemas/{entity.name}", {"schema": "string", "version": "int"}
    )


def schema_report(lake: Lake, entity: Entity) -> DataFrame:
    """Report each schema version's drift from the declared schema, with file and row counts."""
    bronze_counts = (
        get_evolving_table(lake, entity)
        .read()
        .groupBy("_source_file", "_schema_version")
    )
    bronze_counts = bronze_counts.agg(
        F.expr("count(*) AS loaded"), F.expr("count(_rescued_line) AS rescued")
    )
    silver_counts = (
        lake.silver(get_evolved_entity(lake, entity))
        .read()
        .groupBy("_source_file")
        .count()
    )
    metrics = bronze_counts.join(silver_counts, "_source_file", "left").groupBy(
        F.expr("_schema_version version")
    )
    metrics = metrics.agg(
        F.expr("count(*) AS files"),
        F.expr("sum(loaded) AS rows_loaded"),
        F.expr("sum(rescued) AS rescued_rows"),
        F.expr("sum(count) AS silver_rows"),
    )
    actual, declared = (
        f"from_json({expr}, '{_SCHEMA_JSON_TYPE}')"
        for expr in ("schema", _declared_schema_sql(entity))
    )
    changed_names = f"array_except({actual}, {declared}).name"
    report_df = (
        get_schema_registry(lake, entity).read().join(metrics, "version", "left")
    )
    return report_df.selectExpr(
        f"'{entity.name}' AS source_name",
        "version AS schema_version",
        f"array_join(transform({actual}, c -> concat(c.name, ' ', c.type)), '; ') AS columns",
        f"array_join(array_except({actual}.name, {declared}.name), ',') AS added_columns",
        f"array_join(array_except({declared}.name, {actual}.name), ',') AS dropped_columns",
        f"array_join(array_intersect({changed_names}, {declared}.name), ',') AS retyped_columns",
        *metrics.columns[1:],
    ).fillna(0)


def _get_bronze_table(lake: Lake, entity: Entity, columns: Columns) -> Table:
    table_columns = _stored_columns(entity, columns) | _LINEAGE_COLUMNS
    return lake.table(f"bronze/evolving_{entity.name}", table_columns)


def _stored_columns(entity: Entity, columns: Columns) -> Columns:
    added_ddl = ", ".join(
        f"{quote_identifier(n)}: string" for n in columns if n not in entity.columns
    )
    declared_columns = {name: columns[name] for name in entity.columns}
    return declared_columns | (
        {ADDED_STRUCT_COLUMN: f"struct<{added_ddl}>"} if added_ddl else {}
    )


def _type_widening_order(declared_type: str) -> list[str]:
    return [declared_type, *_WIDER_TYPES.get(declared_type, ())]


def _declared_schema_sql(entity: Entity) -> str:
    """Build a SQL expression for the declared schema in the registry's JSON format."""
    fields = (
        f"struct('{name}' name, '{dtype}' type)"
        for name, dtype in entity.columns.items()
    )
    return f"to_json(array({', '.join(fields)}))"


def _parse_records(
    lines_df: DataFrame, entity: Entity, folder: LandingFolder
) -> DataFrame:
    """Return the data lines with their ``delivery`` and field ``names`` (empty where unusable).

    A file's first line counts as a header only if it includes the business key column. Otherwise,
    all of the file's lines are rescued.
    """
    file_starts_df = lines_df.groupBy("_file").agg(
        F.expr("min(_line) FILTER (WHERE _block = 0) AS _first")
    )
    file_starts_df = materialize(file_starts_df)
    first_lines_df = skew_safe_join(
        lines_df, file_starts_df.selectExpr("_first AS _line"), "_line", "left_semi"
    )
    headers_df = first_lines_df.selectExpr(
        "_file", "transform(fields, name -> lower(trim(name))) AS listed"
    )
    dedup_lambda = (
        "(name, place) -> if(array_position(listed, name) = place + 1, name, '')"
    )
    layouts_df = file_starts_df.join(
        headers_df.where(f"array_contains(listed, '{entity.key}')"), "_file", "left"
    )
    layouts_df = layouts_df.selectExpr(
        "_file",
        f"{folder.delivery_name('_file')} AS delivery",
        "if(listed IS NULL, NULL, _first) AS _header_line",
        f"coalesce(transform(listed, {dedup_lambda}), array()) AS names",
    )
    joined_df = skew_safe_join(lines_df, materialize(layouts_df), "_file")
    records_df = joined_df.where(
        "NOT _line <=> _header_line AND NOT trim(line_text) <=> ''"
    )
    return records_df.select("delivery", "line_text", "names", "fields")


def _infer_delivery_schemas(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Infer each delivery's ``schema``.

    Each declared column gets the narrowest type that fits at least half of its parseable values.
    """
    map_args = []
    for name, declared_type in entity.columns.items():
        field_expr, (*narrower_types, widest_type) = _field_by_name_sql(
            name
        ), _type_widening_order(declared_type)
        when_clauses = " ".join(
            f"""WHEN 2 * count_if({parse(field_expr, dtype)} = {parse(field_expr, widest_type)})
                     >= count({parse(field_expr, widest_type)}) THEN '{dtype}'"""
            for dtype in narrower_types
        )
        type_expr = (
            f"CASE {when_clauses} ELSE '{widest_type}' END"
            if when_clauses
            else f"'{widest_type}'"
        )
        map_args += [quoted(name), type_expr]
    types_df = records_df.groupBy("delivery", "names").agg(
        F.expr(f"map({', '.join(map_args)}) AS types")
    )
    field_lambda = "name -> struct(name, coalesce(types[name], 'string') AS type)"
    schema_expr = f"to_json(transform(array_remove(names, ''), {field_lambda}))"
    return types_df.groupBy("delivery").agg(F.expr(f"max({schema_expr}) AS schema"))


def _register_schemas(registry: Table, entity: Entity, schemas_df: DataFrame) -> None:
    """Register new schemas, assigning versions in order of first delivery. Safe to retry."""
    if not registry.snapshot().version:
        declared_df = small_frame(registry.spark, [(1,)], {"version": "int"})
        registry.append(
            declared_df.selectExpr(
                "version", f"{_declared_schema_sql(entity)} AS schema"
            )
        )
    registered_df = registry.read()
    incoming_df = schemas_df.groupBy("schema").agg(F.min("delivery").alias("first"))
    version_expr = (
        f"{registered_df.count()} + row_number() OVER (ORDER BY first) AS version"
    )
    registry.append(
        incoming_df.join(registered_df, "schema", "left_anti").selectExpr(
            "schema", version_expr
        )
    )


def _widen_columns(entity: Entity, columns: Columns, schemas_df: DataFrame) -> Columns:
    """Return ``columns`` merged with any new columns and wider types in ``schemas_df``."""
    widened = dict(columns)
    fields_df = schemas_df.selectExpr(
        f"inline(from_json(schema, '{_SCHEMA_JSON_TYPE}'))"
    ).distinct()
    for name, dtype in sorted(fields_df.collect()):
        widening_order = _type_widening_order(entity.columns.get(name, "string"))
        widened[name] = max(dtype, widened.get(name, dtype), key=widening_order.index)
    return widened


def _cast_by_name(
    records_df: DataFrame, entity: Entity, columns: Columns, run: RunContext
) -> DataFrame:
    raw_aliases = {name: f"_text_{index}" for index, name in enumerate(columns)}
    cast_exprs = {
        name: parse(raw_aliases[name], dtype) for name, dtype in columns.items()
    }
    lossless_checks = (
        f"{cast_exprs[name]} = {parse(raw_aliases[name], _type_widening_order(entity.columns.get(name, dtype))[-1])}"
        for name, dtype in columns.items()
    )
    lossless_count = " + ".join(f"int(({check}) IS TRUE)" for check in lossless_checks)
    added_columns = [name for name in columns if name not in entity.columns]
    added_fields = ", ".join(
        f"{raw_aliases[name]} AS {quote_identifier(name)}" for name in added_columns
    )
    has_added_values = (
        f"coalesce({', '.join(map(raw_aliases.get, added_columns))}) IS NOT NULL"
    )

    raw_df = records_df.selectExpr(
        "*", *(f"{_field_by_name_sql(name)} {raw_aliases[name]}" for name in columns)
    )
    return raw_df.selectExpr(
        *(f"{cast_exprs[name]} AS {name}" for name in entity.columns),
        *(
            [
                f"if({has_added_values}, struct({added_fields}), NULL) AS {ADDED_STRUCT_COLUMN}"
            ]
            if added_columns
            else []
        ),
        f"{timestamp_literal(run.time)} AS _ingested_at",
        "delivery AS _source_file",
        "version AS _schema_version",
        f"if({lossless_count} < size(array_remove(fields, '')), line_text, NULL) AS _rescued_line",
    )


def _field_by_name_sql(name: str) -> str:
    return field_at("fields", f"array_position(names, {quoted(name)})")
