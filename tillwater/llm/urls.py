"""URL canonicalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwater.llm.columns import let

# Captures the scheme, user info, host, port, path and query of an absolute URL (RFC 3986).
_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#@]*@)?(\[[^\]]*\]|[^:/?#]*):?([^/?#]*)([^?#]*)\??([^#]*)"
_DEFAULT_PORTS = ("http:80", "https:443")
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = "(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"
# Percent-encoded unreserved characters (letters, digits, "-", ".", "_", "~"), safe to decode.
_UNRESERVED_ESCAPE_PATTERN = "(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of ``url``, or null if it is null or blank.

    Lowercases the scheme and host and normalizes percent-encoding. Removes default ports, dot
    segments, the fragment and tracking parameters, and sorts the remaining parameters by name.
    Values that are not absolute URLs are only trimmed.
    """
    trimmed = F.nullif(F.btrim(url, F.lit(" \t\r\n<>")), F.lit(""))
    return let(
        trimmed,
        lambda value: F.when(
            value.rlike(_URL_PATTERN), _normalize_components(value)
        ).otherwise(value),
    )


def _normalize_components(url: Column) -> Column:
    def build_url(parts: Column) -> Column:
        scheme, user, host, port, path, query = (parts[index] for index in range(6))
        origin = F.concat(F.lower(scheme), F.lit("://"), user, F.lower(host))
        is_default_port = (port == "") | F.lower(F.concat_ws(":", scheme, port)).isin(
            *_DEFAULT_PORTS
        )
        origin_with_port = F.concat_ws(":", origin, F.when(~is_default_port, port))
        base_url = F.concat(origin_with_port, _remove_dot_segments(path))
        return F.concat_ws(
            "?", base_url, F.nullif(_sort_query_parameters(query), F.lit(""))
        )

    # No component contains "#", so using it as a delimiter extracts them all in one regex match.
    normalized = F.when(url.contains("%"), _normalize_escapes(url)).otherwise(url)
    return let(
        F.split(F.regexp_replace(normalized, _URL_PATTERN, "$1#$2#$3#$4#$5#$6"), "#"),
        build_url,
    )


def _normalize_escapes(url: Column) -> Column:
    def normalize_token(token: Column) -> Column:
        escape = F.substr(token, F.lit(1), F.lit(3))
        suffix = F.substr(token, F.lit(4))
        return (
            F.when(
                token.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.url_decode(escape), suffix),
            )
            .when(token.rlike(r"^%\p{XDigit}{2}"), F.concat(F.upper(escape), suffix))
            .otherwise(token)
        )

    return F.array_join(F.transform(F.split(url, "(?=%)"), normalize_token), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        current = F.when(segment == ".", acc).otherwise(F.concat(acc, F.array(segment)))
        return F.when(segment == "..", parent).otherwise(current)

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    resolved = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return F.when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)


def _sort_query_parameters(query: Column) -> Column:
    """Drop empty and tracking parameters, and sort the rest by name.

    The sort is stable because the order of repeated parameters may be significant.
    """

    def build_sort_key(param: Column, index: Column) -> Column:
        name = F.substring_index(param, "=", 1)
        return F.struct(name.alias("name"), index.alias("place"), param.alias("text"))

    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return F.array_join(F.sort_array(F.transform(params, build_sort_key))["text"], "&")
