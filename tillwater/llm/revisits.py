"""Resolve WARC "not modified" revisit records to their original responses.

A crawler stores no payload for a 304 response. Each such record is as-of joined to the latest
earlier full response for its canonical URL. If their validators match, it gets that payload and
the stored headers, updated as an HTTP cache would (RFC 9111, sections 3.2 and 4.3.4).

The as-of join is a prefix maximum over headers only, so a URL can have any number of captures.
Payloads are shuffled once, keyed by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwater.llm.columns import let
from tillwater.llm.prefix import with_prefix_maxima
from tillwater.llm.urls import canonical_url
from tillwater.operators.skew import estimate_slices_per_key
from tillwater.runtime import materialize

# These headers apply to a single connection, so they are never stored.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# These headers describe the stored payload, so a response without a body can't update them.
BODY_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_IS_FULL_RESPONSE = """warc_type = 'response' AND http_status = 200 AND payload IS NOT NULL
              AND truncated IS NOT TRUE"""
_IS_NOT_MODIFIED = """warc_type = 'revisit' AND endswith(profile, '/server-not-modified')
                      OR warc_type IN ('revisit', 'response') AND http_status = 304"""


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit or 304 response in the ``parse_records`` output.

    Each row has its ``record_id``, ``target_uri``, canonical ``url`` and ``warc_date``, the
    ``original_id`` and ``original_date`` of the latest complete 200 response strictly before it,
    the ``validator`` compared (etag, last_modified or none), and an ``outcome``:

    * ``resolved``, with the merged ``http_headers``, ``payload_sha256`` and ``payload``;
    * ``validator_mismatch``: the server validated a different version from the stored one;
    * ``no_earlier_response``;
    * ``unplaced``: the URL or date is null. Responses missing either are never used as originals.

    Timestamp ties between responses are broken by the highest record id. Null headers are treated
    as empty, and an empty payload is valid. Duplicate revisits each produce a row, while duplicate
    responses count once. Other columns are ignored, and empty input gives empty output.
    """
    captures = materialize(_select_captures(records))
    has_url_and_date = F.col("url").isNotNull() & F.col("warc_date").isNotNull()
    response = F.struct("warc_date", "record_id", "payload_sha256", "http_headers")
    timeline = captures.withColumn(
        "response", F.when(has_url_and_date & F.col("is_full"), response)
    )
    # Revisits sort first on timestamp ties, so they only match strictly earlier responses.
    sort_keys = ["warc_date", "is_full", "record_id"]
    joined = with_prefix_maxima(
        timeline, ["url"], sort_keys, original="response"
    ).where("NOT is_full")

    new_headers = F.col("http_headers")
    stored_headers = F.col("original.http_headers")
    validator, validator_matches = _compare_validators(new_headers, stored_headers)
    outcome = (
        F.when(~has_url_and_date, "unplaced")
        .when(F.col("original").isNull(), "no_earlier_response")
        .when(validator_matches, "resolved")
        .otherwise("validator_mismatch")
    )
    is_resolved = F.col("outcome") == "resolved"
    revisits = joined.withColumn("outcome", outcome).select(
        "record_id",
        "target_uri",
        "url",
        "warc_date",
        F.col("original.record_id").alias("original_id"),
        F.col("original.warc_date").alias("original_date"),
        F.when(F.col("original").isNotNull(), validator).alias("validator"),
        "outcome",
        F.when(is_resolved, merge_headers(stored_headers, new_headers)).alias(
            "http_headers"
        ),
        F.when(is_resolved, F.col("original.payload_sha256")).alias("payload_sha256"),
    )
    return _with_payloads(materialize(revisits), records)


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert new headers into the stored ones by name, skipping hop-by-hop and body headers."""

    def get_name(header: Column) -> Column:
        return F.lower(header["name"])

    def apply_updates(updates: Column) -> Column:
        def has_no_update(header: Column) -> Column:
            return ~F.exists(
                updates, lambda update: get_name(update) == get_name(header)
            )

        return F.concat(F.filter(stored_headers, has_no_update), updates)

    def select_updates(excluded_names: Column) -> Column:
        return F.filter(
            new_headers,
            lambda header: ~F.array_contains(excluded_names, get_name(header)),
        )

    connection_options = F.split(
        F.lower(F.array_join(_values(new_headers, "connection"), ",")), r"\s*,\s*"
    )
    excluded_names = F.concat(
        F.lit([*HOP_BY_HOP_HEADERS, *BODY_HEADERS]), connection_options
    )
    return let(let(excluded_names, select_updates), apply_updates)


def _select_captures(records: DataFrame) -> DataFrame:
    """Select full responses and revisits, dropping their payloads."""
    is_full = F.expr(f"({_IS_FULL_RESPONSE}) IS TRUE")
    return records.where(f"({_IS_FULL_RESPONSE}) OR ({_IS_NOT_MODIFIED})").select(
        "record_id",
        "target_uri",
        canonical_url(F.col("target_uri")).alias("url"),
        "warc_date",
        is_full.alias("is_full"),
        F.coalesce("http_headers", F.array()).alias("http_headers"),
        F.when(is_full, F.sha2("payload", 256)).alias("payload_sha256"),
    )


def _values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _compare_validators(
    new_headers: Column, stored_headers: Column
) -> tuple[Column, Column]:
    """Return the preferred validator present in both responses, and whether it matches.

    A strong ETag must match exactly. A weak ETag also matches its stored strong form.
    """
    etag, stored_etag, date, stored_date = (
        F.get(_values(headers, name), 0)
        for name in ("etag", "last-modified")
        for headers in (new_headers, stored_headers)
    )
    same_etag = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    same_date = date == stored_date
    validator = F.when(same_etag.isNotNull(), "etag").when(
        same_date.isNotNull(), "last_modified"
    )
    return validator.otherwise("none"), F.coalesce(same_etag, same_date, F.lit(True))


def _with_payloads(revisits: DataFrame, records: DataFrame) -> DataFrame:
    """Join payloads to resolved revisits, salting the join key to spread hot keys across tasks."""
    resolved = revisits.where("outcome = 'resolved'")
    n_salts = estimate_slices_per_key(resolved, "payload_sha256") or "1"
    payloads = records.where(_IS_FULL_RESPONSE).selectExpr(
        "sha2(payload, 256) AS payload_sha256", "payload"
    )
    replicated = payloads.selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS salt"
    )
    salted = resolved.selectExpr("*", f"spark_partition_id() % {n_salts} AS salt")
    join_keys = ["payload_sha256", "salt"]
    joined = salted.join(replicated.dropDuplicates(join_keys), join_keys).select(
        *revisits.columns, "payload"
    )
    return joined.unionByName(
        revisits.where("outcome != 'resolved'"), allowMissingColumns=True
    )
