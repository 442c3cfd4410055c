"""DuckDB SQL for the sales fact table and the serving tables."""

from tillwater.model import SALES_CONTENT_COLUMNS
from tillwater.queries.control_sql import SERVING_WATERMARKS
from tillwater.queries.silver_sql import (
    FAILURE_CONDITIONS,
    LATEST,
    MERGED_BY_SOURCE,
    REJECTED_CUSTOMERS,
    SILVER,
    at_first_run,
    over,
    split_at_cutoff,
)

_PAYMENT_TOTALS = """
    SELECT order_id, count(*) AS payment_count, sum(amount)::DECIMAL(22,2) AS total_paid,
           sum(if(payment_status = 'SUCCESS', amount, 0))::DECIMAL(22,2) AS success_paid,
           max(payment_ts) AS latest_payment_ts
    FROM payments GROUP BY order_id"""

_TRACKING_STATE = """
    SELECT order_id, count(*) OVER (PARTITION BY order_id) AS event_count, shipment_event_id,
           status AS shipment_status, carrier AS shipment_carrier, event_ts AS latest_shipment_ts
    FROM shipments
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY event_ts DESC, _ingested_at DESC, shipment_event_id DESC)"""


def fact_sql(built_at_expr: str) -> str:
    """Return SQL that builds the fact table from Silver tables named after their sources."""
    return f"""
        SELECT order_id, order_date, order_status, customer_id, customer_name, city, state, country,
               product_id, product_name, category, price AS unit_price, quantity,
               (price::DECIMAL(24,2) * quantity)::DECIMAL(24,2) AS gross_revenue,
               coalesce(paid.total_paid, 0)::DECIMAL(22,2) AS total_paid, latest_payment_ts,
               shipment_status, shipment_carrier, latest_shipment_ts,
               greatest(o.updated_at, effective_from, p.updated_at, latest_payment_ts,
                        latest_shipment_ts) AS updated_at,
               ({built_at_expr})::TIMESTAMP AS _ingested_at
        FROM orders o
        LEFT JOIN (FROM customers WHERE is_current) USING (customer_id)
        LEFT JOIN products p USING (product_id)
        LEFT JOIN ({_PAYMENT_TOTALS}) paid USING (order_id)
        LEFT JOIN ({_TRACKING_STATE}) USING (order_id)"""


def refreshed_fact_sql(first_built_at: str) -> str:
    """Return SQL for the fact table after a second run. The first run's feeds must be defined."""

    def changed_key_predicate(key: str, source: str) -> str:
        return f"""{key} IN (SELECT {key} FROM (
            (FROM {source} EXCEPT FROM old_{source}) UNION (FROM old_{source} EXCEPT FROM {source})
        ))"""

    predicates = [
        changed_key_predicate("customer_id", "customers"),
        changed_key_predicate("product_id", "products"),
    ]
    predicates += [
        changed_key_predicate("order_id", source)
        for source in ("orders", "payments", "shipments")
    ]
    old_tables = {f"old_{source}": at_first_run(sql) for source, sql in SILVER.items()}
    return over(
        fact_sql(f"if({' OR '.join(predicates)}, '2026-01-01', '{first_built_at}')"),
        old_tables | MERGED_BY_SOURCE,
    )


PAYMENT_TOTALS = over(_PAYMENT_TOTALS, {"payments": LATEST["payments"]})
TRACKING_STATE = over(_TRACKING_STATE, {"shipments": LATEST["shipments"]})

SALES_FACT = over(fact_sql("'2026-01-01'"), SILVER)
FIRST_RUN_FACT = at_first_run(over(fact_sql("'2025-11-01'"), SILVER))
_FACT_AT_CUTOFF = split_at_cutoff(FIRST_RUN_FACT)
REFRESHED_FACT = split_at_cutoff(refreshed_fact_sql("2025-11-01"))

AFFECTED_ORDERS = (
    over(
        f"""SELECT order_id,
               effective_from > {SERVING_WATERMARKS["customers"]} AS by_customer,
               p.updated_at > {SERVING_WATERMARKS["products"]} AS by_product,
               o.updated_at > {SERVING_WATERMARKS["orders"]} AS by_order,
               order_id IN (SELECT order_id FROM payments
                            WHERE payment_ts > {SERVING_WATERMARKS["payments"]}) AS by_payment,
               order_id IN (SELECT order_id FROM shipments
                            WHERE event_ts > {SERVING_WATERMARKS["shipments"]}) AS by_shipment
        FROM orders o
        JOIN (FROM customers WHERE is_current) USING (customer_id)
        JOIN products p USING (product_id)""",
        SILVER,
    )
    + " WHERE by_customer OR by_product OR by_order OR by_payment OR by_shipment"
)

AFFECTED_FACT_ROWS = (
    f"FROM ({SALES_FACT}) SEMI JOIN ({AFFECTED_ORDERS}) USING (order_id)"
)

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in SALES_CONTENT_COLUMNS
)


def _diff_sql(old_sql: str, new_sql: str) -> str:
    return f"""
        SELECT order_id,
               CASE WHEN a.order_id IS NULL THEN 'added' WHEN b.order_id IS NULL THEN 'removed'
                    ELSE 'changed' END AS change_type,
               if(change_type = 'changed', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
               (coalesce(b.gross_revenue, 0) - coalesce(a.gross_revenue, 0))::DECIMAL(25,2)
                   AS revenue_delta,
               (coalesce(b.total_paid, 0) - coalesce(a.total_paid, 0))::DECIMAL(23,2) AS paid_delta
        FROM ({old_sql}) a FULL JOIN ({new_sql}) b USING (order_id)
        WHERE changed_columns IS DISTINCT FROM ''"""


FACT_DIFFERENCES = _diff_sql(_FACT_AT_CUTOFF, SALES_FACT)

ORDER_LOOKUP = f"""
    SELECT order_id, order_status, total_paid, latest_payment_ts, shipment_status, shipment_carrier
    FROM ({SALES_FACT}) WHERE order_id IN ('ORD-1000000000', 'ORD-1000000002', 'ORD-0')"""

STAGED_ROWS = f"({_FACT_AT_CUTOFF}) UNION ALL ({SALES_FACT})"

SERVED_FACT = f"""
    FROM ({STAGED_ROWS}) QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY greatest(updated_at, latest_payment_ts, latest_shipment_ts, _ingested_at) DESC,
                 _ingested_at DESC)"""

SERVING_COUNTS = f"""
    WITH served AS MATERIALIZED ({SERVED_FACT}), gold AS MATERIALIZED ({SALES_FACT})
    SELECT (SELECT count(*) FROM served) AS total_rows,
           (SELECT count(*) FROM ({STAGED_ROWS})) AS staged_rows,
           (SELECT count(*) FROM gold) AS gold_rows,
           count(*) FILTER (change_type = 'added') AS missing_orders,
           count(*) FILTER (change_type = 'removed') AS extra_orders,
           count(*) FILTER (change_type = 'changed') AS differing_orders
    FROM ({_diff_sql("FROM served", "FROM gold")})"""

SERVING_FACT_LOOKUP = f"""
    SELECT request, order_id, order_date, order_status, gross_revenue, total_paid,
           latest_payment_ts, shipment_status, shipment_carrier
    FROM ({SERVED_FACT}) JOIN unnest(['ids', 'period']) requests(request)
      ON if(request = 'ids', order_id IN ('ORD-1000000000', 'ORD-1000000002', 'ORD-0'),
            order_date >= '2025-10-20' AND order_date < '2025-11-10')"""

_LAYERS = {
    "bronze": "FROM customer_feed",
    "dimension": SILVER["customers"],
    "errors": REJECTED_CUSTOMERS,
    "gold": SALES_FACT,
    "staging": STAGED_ROWS,
    "serving": SERVED_FACT,
}
_ALL_LAYERS = " UNION ALL BY NAME ".join(
    f"(SELECT '{layer}' AS table_name, * FROM ({sql}))"
    for layer, sql in _LAYERS.items()
)

PERSONAL_VALUES_AFTER_ERASURE = f"""
    WITH gone AS (
        SELECT customer_id, op = 'DELETE' AS erased FROM customer_changes
        WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id ORDER BY log_position DESC, _ingested_at DESC, op DESC))
    SELECT table_name, customer_id,
           if(erased AND customer_name NOTNULL, 'ERASED', customer_name) AS customer_name,
           if(erased AND email NOTNULL,
              if({FAILURE_CONDITIONS["customers"]["invalid email"]}, 'ERASED', 'erased@erased.invalid'),
              email) AS email,
           if(erased AND phone NOTNULL, 'ERASED', phone) AS phone,
           if(erased AND city NOTNULL, 'ERASED', city) AS city, count(*) AS row_count
    FROM ({_ALL_LAYERS}) LEFT JOIN gone USING (customer_id) GROUP BY 1, 2, 3, 4, 5, 6"""
