"""DuckDB SQL for the Silver and error tables. For simplicity, every run rereads all of Bronze."""

FEEDS = {
    "customers": "customer_feed",
    "products": "product_feed",
    "orders": "order_feed",
    "payments": "payment_feed",
    "shipments": "shipment_feed",
}
KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "payments": "payment_id",
    "shipments": "shipment_event_id",
}
TIME_COLUMNS = {
    "customers": "updated_at",
    "products": "updated_at",
    "orders": "updated_at",
    "payments": "payment_ts",
    "shipments": "event_ts",
}
ATTRIBUTES = {
    "customers": "customer_name, email, phone, city, state, country, signup_date",
    "products": "product_name, category, price, currency, launch_date",
    "orders": "customer_id, product_id, quantity, order_date, order_status",
    "payments": "order_id, amount, payment_mode, payment_status",
    "shipments": "order_id, status, carrier",
}


def _null_checks(columns: str) -> dict[str, str]:
    return {f"{column} is null": f"{column} IS NULL" for column in columns.split()}


# Data quality rules per source, mapping each failure reason to its failure condition.
FAILURE_CONDITIONS = {
    "customers": _null_checks("customer_id customer_name email")
    | {"invalid email": """email NOT LIKE '_%@_%._%' OR email LIKE '%@%@%'
                            OR regexp_matches(email, '[[:space:]]')"""}
    | _null_checks("country signup_date updated_at")
    | {"signup_date is future": "signup_date > DATE '2026-01-01'"},
    "products": _null_checks(
        "product_id product_name category price currency launch_date updated_at"
    )
    | {"price is negative": "price < 0"},
    "orders": _null_checks(
        "order_id customer_id product_id quantity order_date updated_at order_status"
    )
    | {"quantity is not positive": "quantity <= 0"},
    "payments": _null_checks(
        "payment_id order_id amount payment_mode payment_ts payment_status"
    )
    | {"amount is not positive": "amount <= 0"},
    "shipments": _null_checks("shipment_event_id order_id event_ts status"),
}


def over(sql: str, ctes: dict[str, str]) -> str:
    """Wrap ``sql`` in materialized CTEs that define or override the given table names."""
    definitions = ", ".join(
        f"{name} AS MATERIALIZED ({body})" for name, body in ctes.items()
    )
    return f"WITH {definitions} FROM ({sql})"


def at_first_run(sql: str) -> str:
    """Wrap ``sql`` so that it reads the feeds as of the first of two runs."""
    return over(sql, {feed: f"FROM first_{feed}" for feed in FEEDS.values()})


def split_at_cutoff(sql: str) -> str:
    """Define the first-run feeds for ``sql`` as the rows ingested before November 2025."""
    first_run_feeds = {
        f"first_{f}": f"FROM {f} WHERE _ingested_at < '2025-11-01'"
        for f in FEEDS.values()
    }
    return over(sql, first_run_feeds)


def union_over_sources(
    template: str, sources=tuple(FEEDS), **extra_fields: dict[str, str]
) -> str:
    """Render ``template`` for each source and combine the queries with UNION ALL."""
    fields = {
        "feed": FEEDS,
        "key": KEYS,
        "time": TIME_COLUMNS,
        "attributes": ATTRIBUTES,
    } | extra_fields
    queries = (
        template.format(
            source=source, **{name: values[source] for name, values in fields.items()}
        )
        for source in sources
    )
    return " UNION ALL ".join(f"({sql})" for sql in queries)


def version_order(source: str, direction: str) -> str:
    columns = [
        TIME_COLUMNS[source],
        "_ingested_at",
        *ATTRIBUTES[source].split(", "),
        "_source_file",
    ]
    return ", ".join(f"{column} {direction}" for column in columns)


def latest(source: str, rows_sql: str, partition_by: str | None = None) -> str:
    return f"""FROM ({rows_sql}) QUALIFY 1 = row_number() OVER (
        PARTITION BY {partition_by or KEYS[source]} ORDER BY {version_order(source, "DESC NULLS LAST")})"""


def _dq_result_sql(source: str) -> str:
    reasons = (
        f"CASE WHEN {condition} THEN '{reason}' END"
        for reason, condition in FAILURE_CONDITIONS[source].items()
    )
    return f"""SELECT *, concat_ws('; ', {", ".join(reasons)}) AS dq_reason,
                      dq_reason = '' AS dq_pass FROM {FEEDS[source]}"""


def _rejected_rows_sql(source: str) -> str:
    hash_inputs = "coalesce(COLUMNS(* EXCLUDE (dq_reason, dq_pass))::VARCHAR, '<NULL>')"
    return f"""SELECT DISTINCT *, sha256(concat_ws('||', UNPACK({hash_inputs}))) AS dq_record_id,
                      'DATA_QUALITY' AS error_type FROM ({_dq_result_sql(source)}) WHERE NOT dq_pass"""


def _upsert_sql(source: str, existing_sql: str, incoming_sql: str) -> str:
    return f"""
        SELECT * EXCLUDE (run)
        FROM (SELECT *, 1 AS run FROM ({existing_sql}) UNION ALL SELECT *, 2 FROM ({incoming_sql}))
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {KEYS[source]} ORDER BY {TIME_COLUMNS[source]} DESC, run)"""


VALID = {
    source: f"SELECT * EXCLUDE (dq_reason, dq_pass) FROM ({_dq_result_sql(source)}) WHERE dq_pass"
    for source in FEEDS
}
LATEST = {source: latest(source, VALID[source]) for source in FEEDS}

CUSTOMER_DQ_RESULTS = _dq_result_sql("customers")

_TRACKED_COLUMNS = ATTRIBUTES["customers"]
_BY_VERSION = (
    f"PARTITION BY customer_id ORDER BY {version_order('customers', 'NULLS FIRST')}"
)
_INTERVAL = """updated_at AS effective_from,
    coalesce(lead(updated_at) OVER versions, TIMESTAMP '9999-12-31') AS effective_to,
    lead(updated_at) OVER versions IS NULL AS is_current"""

CUSTOMER_HISTORY = f"""
    SELECT customer_id, {_TRACKED_COLUMNS}, {_INTERVAL}
    FROM ({VALID["customers"]}) WINDOW versions AS ({_BY_VERSION})"""

PRODUCTS = LATEST["products"]

_HAS_CUSTOMER = f"customer_id IN (SELECT customer_id FROM ({VALID['customers']}))"
_HAS_PRODUCT = f"product_id IN (SELECT product_id FROM ({VALID['products']}))"
HAS_PARENTS = f"{_HAS_CUSTOMER} AND {_HAS_PRODUCT}"

ORDERS = f"FROM ({LATEST['orders']}) WHERE {HAS_PARENTS}"


def _filter_by_orders_sql(source: str, orders_sql: str, operator: str = "IN") -> str:
    return f"FROM ({LATEST[source]}) WHERE order_id {operator} (SELECT order_id FROM ({orders_sql}))"


PAYMENTS = _filter_by_orders_sql("payments", ORDERS)
SHIPMENTS = _filter_by_orders_sql("shipments", ORDERS)

SILVER = dict(
    zip(FEEDS, (CUSTOMER_HISTORY, PRODUCTS, ORDERS, PAYMENTS, SHIPMENTS), strict=True)
)


def _changed_columns_sql(old_alias: str, new_alias: str) -> str:
    columns = _TRACKED_COLUMNS.split(", ")
    change_exprs = (
        f"CASE WHEN {old_alias}.{c} IS DISTINCT FROM {new_alias}.{c} THEN '{c}' END"
        for c in columns
    )
    return f"concat_ws(',', {', '.join(change_exprs)})"


_MERGED_CUSTOMERS = f"""
    WITH stored AS ({at_first_run(CUSTOMER_HISTORY)}),
    changes AS (
        SELECT n.* FROM ({LATEST["customers"]}) n
        LEFT JOIN (FROM stored WHERE is_current) s ON s.customer_id = n.customer_id
        WHERE s.customer_id IS NULL OR {_changed_columns_sql("s", "n")} != '')
    SELECT s.* REPLACE (
        if(s.is_current, coalesce(c.updated_at, s.effective_to), s.effective_to) AS effective_to,
        s.is_current AND c.updated_at IS NULL AS is_current)
    FROM stored s LEFT JOIN changes c ON s.customer_id = c.customer_id
    UNION ALL
    SELECT customer_id, {_TRACKED_COLUMNS}, updated_at, TIMESTAMP '9999-12-31', true FROM changes"""
_MERGED_ORDERS = _upsert_sql("orders", at_first_run(ORDERS), ORDERS)

# Silver after a second run. These queries require the first-run feeds to be defined.
MERGED_BY_SOURCE = {
    "customers": _MERGED_CUSTOMERS,
    "products": _upsert_sql("products", at_first_run(PRODUCTS), PRODUCTS),
    "orders": _MERGED_ORDERS,
} | {
    source: _upsert_sql(
        source,
        at_first_run(SILVER[source]),
        _filter_by_orders_sql(source, _MERGED_ORDERS),
    )
    for source in ("payments", "shipments")
}

CUSTOMERS_AFTER_TWO_RUNS = split_at_cutoff(MERGED_BY_SOURCE["customers"])
PRODUCTS_AFTER_TWO_RUNS = split_at_cutoff(MERGED_BY_SOURCE["products"])
ORDERS_AFTER_TWO_RUNS = split_at_cutoff(MERGED_BY_SOURCE["orders"])
PAYMENTS_AFTER_TWO_RUNS = split_at_cutoff(MERGED_BY_SOURCE["payments"])
SHIPMENTS_AFTER_TWO_RUNS = split_at_cutoff(MERGED_BY_SOURCE["shipments"])

LATEST_ORDERS = LATEST["orders"]

_RECENT_ORDERS = over(
    ORDERS, {"order_feed": "FROM order_feed WHERE _ingested_at >= '2025-11-01'"}
)
ORDERS_MERGED_NEWEST_FIRST = _upsert_sql("orders", _RECENT_ORDERS, ORDERS)

HISTORY_VIOLATIONS = f"""
    WITH versions AS (
        SELECT *, count(*) FILTER (is_current) OVER (PARTITION BY customer_id) AS current_rows,
               lead(effective_from) OVER (
                   PARTITION BY customer_id ORDER BY effective_from, effective_to) AS next_start
        FROM ({CUSTOMERS_AFTER_TWO_RUNS}))
    SELECT count(DISTINCT customer_id) AS key_count, count(*) AS version_count,
           count(DISTINCT customer_id) FILTER (current_rows = 0) AS keys_without_current,
           count(DISTINCT customer_id) FILTER (current_rows > 1) AS keys_with_several_current,
           count(DISTINCT customer_id) FILTER (next_start > effective_to) AS keys_with_gaps,
           count(DISTINCT customer_id) FILTER (next_start < effective_to) AS keys_with_overlaps
    FROM versions"""

REJECTED_CUSTOMERS = _rejected_rows_sql("customers")

RULE_FAILURES = union_over_sources(
    """SELECT '{source}' AS source_name, dq_record_id, {key} AS business_key, dq_reason, error_type
       FROM ({rejected})""",
    ("products", "orders", "payments", "shipments"),
    rejected={source: _rejected_rows_sql(source) for source in FEEDS},
)

ORDER_ERRORS = f"""
    SELECT order_id, 'REFERENTIAL_INTEGRITY' AS error_type,
           'customer_id does not exist' AS error_reason
    FROM ({LATEST["orders"]}) WHERE NOT {_HAS_CUSTOMER}
    UNION ALL
    SELECT order_id, 'REFERENTIAL_INTEGRITY', 'product_id does not exist'
    FROM ({LATEST["orders"]}) WHERE NOT {_HAS_PRODUCT}"""


def _child_orphan_errors_sql(source: str, orders_sql: str) -> str:
    return f"""SELECT *, 'REFERENTIAL_INTEGRITY' AS error_type,
                      'order_id does not exist in fact_orders' AS error_reason
               FROM ({_filter_by_orders_sql(source, orders_sql, "NOT IN")})"""


_CHILD_SOURCES = ("payments", "shipments")
_FIRST_RUN_ERRORS = {"orders": ORDER_ERRORS} | {
    s: _child_orphan_errors_sql(s, ORDERS) for s in _CHILD_SOURCES
}
_SECOND_RUN_ERRORS = {"orders": ORDER_ERRORS} | {
    s: _child_orphan_errors_sql(s, _MERGED_ORDERS) for s in _CHILD_SOURCES
}
_ERRORS = {
    source: f"""
        WITH stored AS ({at_first_run(_FIRST_RUN_ERRORS[source])})
        FROM stored UNION ALL
        FROM ({_SECOND_RUN_ERRORS[source]}) ANTI JOIN stored USING ({KEYS[source]}, error_reason)"""
    for source in _FIRST_RUN_ERRORS
}

ORPHAN_ORDERS = split_at_cutoff(_ERRORS["orders"])
ORPHAN_PAYMENTS = split_at_cutoff(_ERRORS["payments"])
ORPHAN_SHIPMENTS = split_at_cutoff(_ERRORS["shipments"])

ORPHAN_RESOLUTION = split_at_cutoff(
    union_over_sources(
        """SELECT '{source}' AS source_name, {key} AS business_key, error_reason,
                  {key} IN (SELECT {key} FROM ({table})) AS in_silver,
                  now.{key} IS NOT NULL AS still_orphan
           FROM ({errors}) LEFT JOIN ({found}) now USING ({key}, error_reason)""",
        tuple(_ERRORS),
        table=MERGED_BY_SOURCE,
        errors=_ERRORS,
        found=_SECOND_RUN_ERRORS,
    )
)

_LATE_CUSTOMERS = f"FROM ({VALID['customers']}) WHERE _ingested_at >= '2025-11-01'"

CUSTOMER_CHANGES = split_at_cutoff(f"""
    SELECT n.customer_id, n.updated_at,
           CASE WHEN s.customer_id IS NULL THEN 'new'
                WHEN n.updated_at < s.effective_from THEN 'stale'
                WHEN {_changed_columns_sql("s", "n")} != '' THEN 'changed' ELSE 'unchanged' END AS change_type,
           CASE WHEN s.customer_id IS NOT NULL THEN {_changed_columns_sql("s", "n")} END AS changed_columns
    FROM ({latest("customers", _LATE_CUSTOMERS)}) n
    LEFT JOIN (FROM ({at_first_run(CUSTOMER_HISTORY)}) WHERE is_current) s
           ON s.customer_id = n.customer_id""")

COLLAPSED_HISTORY = f"""
    SELECT customer_id, (row_number() OVER versions)::INT AS version_no, {_TRACKED_COLUMNS}, {_INTERVAL}
    FROM (FROM ({VALID["customers"]})
          QUALIFY ({_TRACKED_COLUMNS}) IS DISTINCT FROM lag(({_TRACKED_COLUMNS})) OVER ({_BY_VERSION}))
    WINDOW versions AS ({_BY_VERSION})"""

REPAIRED_HISTORY = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER ({_BY_VERSION}) AS place, _ingested_at < '2025-11-01' AS stored
        FROM ({VALID["customers"]}))
    SELECT customer_id, {_TRACKED_COLUMNS}, {_INTERVAL},
           CASE WHEN NOT stored THEN 'inserted'
                WHEN lead(updated_at) OVER versions IS DISTINCT FROM lead(updated_at) OVER earlier
                THEN 'updated' ELSE 'kept' END AS row_change
    FROM numbered
    WINDOW versions AS (PARTITION BY customer_id ORDER BY place),
           earlier AS (PARTITION BY customer_id, stored ORDER BY place)"""

_ORDERS_KNOWN_BY_MONTH = f"""
    FROM months JOIN ({VALID["orders"]}) ON date_trunc('month', _ingested_at) <= run_month"""

MONTHLY_BACKFILL = f"""
    WITH months AS (
        SELECT DISTINCT date_trunc('month', _ingested_at)::DATE AS run_month
        FROM ({union_over_sources("SELECT _ingested_at FROM {feed}", list(FEEDS)[:3])})),
    runs AS (
        SELECT *,
            EXISTS (FROM ({VALID["customers"]}) c WHERE c.customer_id = o.customer_id
                    AND date_trunc('month', c._ingested_at) <= run_month) AS has_customer,
            EXISTS (FROM ({VALID["products"]}) p WHERE p.product_id = o.product_id
                    AND date_trunc('month', p._ingested_at) <= run_month) AS has_product
        FROM ({latest("orders", _ORDERS_KNOWN_BY_MONTH, "run_month, order_id")}) o),
    stored AS (
        SELECT m.run_month, order_id, quantity, r.run_month AS written,
               min(r.run_month) OVER (PARTITION BY m.run_month, order_id) AS inserted
        FROM months m JOIN runs r ON r.run_month <= m.run_month AND has_customer AND has_product
        QUALIFY 1 = row_number() OVER (
            PARTITION BY m.run_month, order_id ORDER BY updated_at DESC, r.run_month))
    SELECT run_month,
           count(*) FILTER (inserted = run_month) AS inserted_rows,
           count(*) FILTER (written = run_month AND inserted < run_month) AS updated_rows,
           count(order_id) AS table_rows,
           (SELECT count(DISTINCT order_id) FILTER (NOT has_customer)
                   + count(DISTINCT order_id) FILTER (NOT has_product)
            FROM runs WHERE runs.run_month <= months.run_month) AS error_rows,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM months LEFT JOIN stored USING (run_month) GROUP BY months.run_month"""
