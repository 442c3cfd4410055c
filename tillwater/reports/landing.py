"""Line-level audits of files in the landing zone.

``lines`` is a DataFrame of ``file_path``, ``line_no`` and ``line_text``; line 1 is a file's header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.parsing import (
    field_at,
    parse_header,
    header_matches,
    parse,
    split_fields,
)
from tillwater.model import ENTITIES, ENTITY_BY_NAME, Entity
from tillwater.operators.joins import skew_safe_join
from tillwater.runtime import materialize, materialize_if_expensive, union_all
from tillwater.sources.landing import (
    INCREMENTAL,
    INITIAL,
    delivery_time_sql,
    cast_columns,
)

_SOURCE_NAME = (
    f"nullif(regexp_extract(file_path, '^landing/({'|'.join(ENTITY_BY_NAME)})/'), '')"
)
_IS_DATA_LINE = "line_no > 1 AND trim(line_text) != ''"
_IS_FULL_OVERLAP = "repeated_lines = distinct_lines"
_PAIR_COLUMNS = "file_path", "suspect", "distinct_lines"

# Lines with equal frequency are hashed across this many ranks. Affects performance, not results.
_RANKS_PER_TIE = 256


def audit_files(lines: DataFrame) -> DataFrame:
    """Validate each file's header and count blank lines and lines with missing or extra fields."""
    line_stats = lines.selectExpr(
        "file_path",
        "if(line_no = 1, line_text, NULL) AS header",
        f"if({_IS_DATA_LINE}, size({split_fields('line_text')}), NULL) AS width",
        "line_no > 1 AS in_body",
    )
    # collect_list is safe here: each file has roughly one entry per distinct field count.
    file_stats = (
        line_stats.groupBy(line_stats.columns)
        .count()
        .groupBy("file_path")
        .agg(
            F.expr("max(header) AS header"),
            F.expr("sum(if(width IS NOT NULL, count, 0)) AS data_lines"),
            F.expr("sum(if(in_body AND width IS NULL, count, 0)) AS blank_lines"),
            F.expr("collect_list(struct(width, count)) AS shapes"),
        )
    )
    with_headers = file_stats.selectExpr(
        "*", f"{_SOURCE_NAME} AS source_name", f"{parse_header('header')} AS names"
    )
    header_cases_sql = " ".join(
        f"WHEN '{entity.name}' THEN {header_matches('names', entity.columns)}"
        for entity in ENTITIES
    )
    mismatch_count_template = "aggregate(shapes, 0L, (n, s) -> n + if(s.width {} array_size(names), s.count, 0))"
    return with_headers.selectExpr(
        "file_path",
        "source_name",
        f"CASE source_name {header_cases_sql} ELSE false END AS header_ok",
        "data_lines",
        "blank_lines",
        f"{mismatch_count_template.format('<')} AS short_lines",
        f"{mismatch_count_template.format('>')} AS long_lines",
    )


def find_duplicate_files(lines: DataFrame, min_overlap_pct: int = 90) -> DataFrame:
    """Find files with at least ``min_overlap_pct`` of their distinct data lines in one earlier file.

    If several files match, report the one with the largest overlap, then the earliest. Undated
    files, such as initial loads, sort before dated ones. Among files with identical sets of lines,
    only the first enters the search, where it is compared with every earlier file that could match.
    """
    digests = lines.where(_IS_DATA_LINE).selectExpr(
        "file_path", "unhex(md5(line_text)) AS line"
    )
    line_hashes = materialize(digests.distinct())
    exact_duplicates = materialize(
        _count_shared_lines(line_hashes, _find_checksum_matches(line_hashes)).where(
            _IS_FULL_OVERLAP
        )
    )
    originals = skew_safe_join(
        line_hashes, exact_duplicates.select("file_path"), "file_path", "left_anti"
    )
    originals = materialize_if_expensive(originals)

    overlaps = _count_shared_lines(
        originals, _find_candidate_pairs(originals, min_overlap_pct)
    )
    matches = overlaps.where(
        f"100 * repeated_lines >= {min_overlap_pct} * distinct_lines"
    )
    best_match_sql = f"min(struct(-repeated_lines AS lacking, {_arrival_order_sql('suspect')} AS file))"
    near_duplicates = matches.groupBy("file_path").agg(
        F.expr(f"{best_match_sql}.file.path AS repeats_file"),
        F.expr("max(repeated_lines) AS repeated_lines"),
        F.expr("max(distinct_lines) AS distinct_lines"),
    )
    near_duplicates = materialize(near_duplicates)

    # Map each exact duplicate to its original, unless an even earlier file contains all its lines.
    fully_contained = near_duplicates.where(_IS_FULL_OVERLAP).selectExpr(
        "file_path AS suspect", "repeats_file"
    )
    resolved = skew_safe_join(exact_duplicates, fully_contained, "suspect")
    resolved = resolved.withColumn(
        "repeats_file", F.coalesce("repeats_file", "suspect")
    )
    return union_all([near_duplicates, resolved.select(near_duplicates.columns)])


def count_cast_failures(lines: DataFrame) -> DataFrame:
    """Count empty values, successful casts and failed casts per typed column in loadable files."""
    headers = _parse_headers(lines)

    def count_cast_results(entity: Entity) -> DataFrame:
        folders = [
            f"landing/{entity.name}/{load_type}/"
            for load_type in (INITIAL, INCREMENTAL)
        ]
        valid_files = headers.where(header_matches("names", entity.columns)).select(
            "file_path"
        )
        data_lines = skew_safe_join(
            _filter_by_folders(lines, *folders).where(_IS_DATA_LINE),
            valid_files,
            "file_path",
            "left_semi",
        )
        typed_columns = {
            name: dtype for name, dtype in entity.columns.items() if dtype != "string"
        }
        positions = {name: index for index, name in enumerate(entity.columns, start=1)}
        raw_values = data_lines.selectExpr(
            f"{split_fields('line_text')} AS fields"
        ).selectExpr(
            *(
                f"{field_at('fields', positions[name])} AS {name}"
                for name in typed_columns
            )
        )
        checked = raw_values.selectExpr(
            "*",
            *(
                f"if({parse(name, dtype)} IS NULL, {name}, NULL) AS bad_{name}"
                for name, dtype in typed_columns.items()
            ),
        )
        metrics_sql = ", ".join(
            f"""struct('{entity.name}' AS source_name, '{name}' AS column_name,
                       count(*) - count({name}) AS empty_fields,
                       count({name}) - count(bad_{name}) AS typed_fields,
                       count(bad_{name}) AS failed_fields, min(bad_{name}) AS first_bad_value)"""
            for name in typed_columns
        )
        return checked.selectExpr(f"inline(array({metrics_sql}))")

    return union_all(map(count_cast_results, ENTITIES))


def load_by_header(lines: DataFrame, entity: Entity) -> DataFrame:
    """Load typed rows from all of a source's files, mapping fields to columns by header name."""
    source_lines = _filter_by_folders(lines, f"landing/{entity.name}/")
    layouts = _parse_headers(source_lines).selectExpr(
        "file_path",
        f"NOT {header_matches('names', entity.columns)} AS drift",
        *(f"array_position(names, '{name}') AS at_{name}" for name in entity.columns),
    )
    data_lines = skew_safe_join(source_lines.where(_IS_DATA_LINE), layouts, "file_path")
    raw_values = data_lines.selectExpr(
        "*", f"{split_fields('line_text')} AS fields"
    ).selectExpr(
        "*",
        *(f"{field_at('fields', f'at_{name}')} AS {name}" for name in entity.columns),
    )
    drift_sql = "coalesce(drift, true) AS header_drift"
    typed_rows = cast_columns(
        raw_values, entity.columns, "file_path", "line_no", drift_sql
    )
    return typed_rows.select("file_path", "line_no", *entity.columns, "header_drift")


def _arrival_order_sql(path_col: str) -> str:
    return f"struct({delivery_time_sql(path_col)} AS landed_at, {path_col} AS path)"


def _find_checksum_matches(line_hashes: DataFrame) -> DataFrame:
    """Pair each file with the earliest file that has the same distinct line count and checksum."""
    checksums = line_hashes.groupBy("file_path").agg(
        F.expr("count(*) AS distinct_lines"),
        F.expr("concat(count(*), ':', bit_xor(xxhash64(line))) AS content"),
    )
    earliest_files = checksums.groupBy("content").agg(
        F.expr(f"min({_arrival_order_sql('file_path')}).path suspect")
    )
    return skew_safe_join(checksums, earliest_files, "content", "inner").where(
        "suspect != file_path"
    )


def _find_candidate_pairs(line_hashes: DataFrame, min_overlap_pct: int) -> DataFrame:
    """Pair each file with all earlier files that could contain ``min_overlap_pct`` of its lines.

    Uses prefix filtering: a file missing at most k lines must contain one of any k + 1, so there
    are no false negatives. The prefix holds the rarest lines, starting with those in no earlier
    file. Only per-rank counts are sorted, so no task has to sort a whole file.
    """
    line_frequencies = line_hashes.groupBy("line").agg(
        F.expr("count(*) AS holders"),
        F.expr(f"min({_arrival_order_sql('file_path')}).path AS first_holder"),
    )
    rank_sql = f"{_RANKS_PER_TIE} * holders + pmod(xxhash64(line), {_RANKS_PER_TIE})"
    ranked = skew_safe_join(line_hashes, line_frequencies, "line", "inner").selectExpr(
        "file_path", "line", f"if(first_holder = file_path, 0, {rank_sql}) AS rank"
    )
    ranked = materialize(ranked)
    rank_counts = (
        ranked.groupBy("file_path", "rank")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY file_path ORDER BY rank) - count AS rarer_lines",
            "sum(count) OVER (PARTITION BY file_path) AS distinct_lines",
        )
    )
    prefix_ranks = rank_counts.where(
        f"rank > 0 AND 100 * rarer_lines <= {100 - min_overlap_pct} * distinct_lines"
    )
    rank_cutoffs = prefix_ranks.groupBy("file_path", "distinct_lines").agg(
        F.expr("max(rank) AS last_rank")
    )
    prefix_lines = skew_safe_join(
        ranked.where("rank > 0"), rank_cutoffs, "file_path", "inner"
    ).where("rank <= last_rank")
    pairs = prefix_lines.join(
        line_hashes.withColumnRenamed("file_path", "suspect"), "line"
    ).select(*_PAIR_COLUMNS)
    return pairs.distinct().where(
        f"{_arrival_order_sql('suspect')} < {_arrival_order_sql('file_path')}"
    )


def _count_shared_lines(line_hashes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the lines shared by each pair of files as ``repeated_lines``."""
    pair_lines = skew_safe_join(
        line_hashes, materialize(pairs.select(*_PAIR_COLUMNS)), "file_path", "inner"
    )
    shared_lines = pair_lines.join(
        line_hashes.withColumnRenamed("file_path", "suspect"), ["suspect", "line"]
    )
    return shared_lines.groupBy(*_PAIR_COLUMNS).agg(
        F.expr("count(*) AS repeated_lines")
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    header_lines = lines.where("line_no = 1")
    return materialize_if_expensive(
        header_lines.selectExpr("file_path", f"{parse_header('line_text')} AS names")
    )


def _filter_by_folders(lines: DataFrame, *folders: str) -> DataFrame:
    return lines.where(
        " OR ".join(f"startswith(file_path, '{folder}')" for folder in folders)
    )
