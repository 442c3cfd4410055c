"""DuckDB SQL for the exact (non-approximate) business reports."""

from tillwater.queries.gold_sql import PAYMENT_TOTALS, SALES_FACT
from tillwater.queries.silver_sql import (
    CUSTOMER_HISTORY,
    LATEST,
    ORDERS,
    PRODUCTS,
    VALID,
    latest,
)

_CURRENT_CUSTOMERS = f"FROM ({CUSTOMER_HISTORY}) WHERE is_current"

MONTHLY_REVENUE = f"""
    WITH months AS (
        SELECT date_trunc('month', order_date)::DATE AS order_month, category,
               count(*) AS order_count, sum(quantity)::BIGINT AS units,
               sum(gross_revenue)::DECIMAL(34,2) AS gross_revenue,
               sum(total_paid)::DECIMAL(32,2) AS total_paid
        FROM ({SALES_FACT}) GROUP BY ALL)
    SELECT m.*, (m.gross_revenue - earlier.gross_revenue)::DECIMAL(35,2) AS revenue_change
    FROM months m LEFT JOIN months earlier
      ON earlier.category = m.category AND earlier.order_month + INTERVAL 1 MONTH = m.order_month"""

REGIONAL_REVENUE = f"""
    SELECT CASE grouping(country, state, city)
               WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total'
           END AS geo_level,
           country, state, city, count(*) AS order_count, count(DISTINCT customer_id) AS buyers,
           coalesce(sum(gross_revenue), 0)::DECIMAL(34,2) AS gross_revenue
    FROM ({SALES_FACT}) GROUP BY ROLLUP (country, state, city)"""

TOP_PRODUCTS = f"""
    SELECT category,
           (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INT
               AS product_rank,
           product_id, product_name, units, revenue::DECIMAL(34,2) AS gross_revenue,
           revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS revenue_share
    FROM (SELECT category, product_id, product_name, sum(quantity)::BIGINT AS units,
                 sum(gross_revenue) AS revenue FROM ({SALES_FACT}) GROUP BY ALL)
    QUALIFY product_rank <= 10"""

CUSTOMER_VALUE = f"""
    SELECT customer_id, c.country, count(order_id) AS order_count,
           count(DISTINCT product_id) AS product_count,
           coalesce(sum(gross_revenue), 0)::DECIMAL(34,2) AS gross_revenue,
           coalesce(sum(total_paid), 0)::DECIMAL(32,2) AS total_paid,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           (DATE '2026-01-01' - max(order_date)::DATE)::INT AS recency_days
    FROM ({_CURRENT_CUSTOMERS}) c LEFT JOIN ({SALES_FACT}) USING (customer_id) GROUP BY ALL"""

SETTLEMENT = f"""
    SELECT *, (gross_revenue - success_paid)::DECIMAL(25,2) AS balance,
           CASE WHEN balance = 0 THEN 'settled' WHEN success_paid = 0 THEN 'unpaid'
                WHEN balance > 0 THEN 'underpaid' ELSE 'overpaid' END AS settlement
    FROM (SELECT order_id, order_status, gross_revenue, f.total_paid,
                 coalesce(p.success_paid, 0)::DECIMAL(22,2) AS success_paid
          FROM ({SALES_FACT}) f LEFT JOIN ({PAYMENT_TOTALS}) p USING (order_id))"""

ENRICHED_ORDER_ROWS = f"""
    SELECT order_id, o.updated_at, o.customer_id, o.product_id, quantity, customer_name, country,
           category, price AS unit_price,
           (price::DECIMAL(24,2) * quantity)::DECIMAL(24,2) AS gross_revenue
    FROM order_feed o
    LEFT JOIN ({_CURRENT_CUSTOMERS}) USING (customer_id)
    LEFT JOIN ({PRODUCTS}) USING (product_id)"""

CUSTOMER_AT_ORDER = f"""
    SELECT order_id, o.customer_id, order_date, v.effective_from, v.city, v.state, v.country,
           if(v.customer_id IS NULL, NULL,
              v.city IS DISTINCT FROM c.city OR v.state IS DISTINCT FROM c.state
              OR v.country != c.country) AS moved_since
    FROM ({ORDERS}) o
    JOIN ({_CURRENT_CUSTOMERS}) c ON c.customer_id = o.customer_id
    LEFT JOIN ({CUSTOMER_HISTORY}) v ON v.customer_id = o.customer_id
         AND v.effective_from <= order_date AND order_date < v.effective_to"""

_PRICE_AS_OF_ORDER_DATE = f"""
    SELECT order_id, p.* FROM ({ORDERS}) o
    JOIN ({VALID["products"]}) p ON p.product_id = o.product_id AND p.updated_at <= order_date"""

PRICE_AT_ORDER = f"""
    SELECT order_id, o.product_id, quantity, past.price AS price_at_order, p.price AS current_price,
           (past.price::DECIMAL(24,2) * quantity)::DECIMAL(24,2) AS revenue_at_order,
           (p.price::DECIMAL(24,2) * quantity - revenue_at_order)::DECIMAL(24,2) AS revenue_drift
    FROM ({ORDERS}) o JOIN ({PRODUCTS}) p USING (product_id)
    LEFT JOIN ({latest("products", _PRICE_AS_OF_ORDER_DATE, "order_id")}) past USING (order_id)"""

STATUS_TRANSITIONS = f"""
    WITH stays AS (
        FROM ({latest("orders", VALID["orders"], "order_id, updated_at")})
        QUALIFY order_status IS DISTINCT FROM
                lag(order_status) OVER (PARTITION BY order_id ORDER BY updated_at)),
    moves AS (
        SELECT order_id, order_status AS from_status, lead(order_status) OVER steps AS to_status,
               epoch_us(lead(updated_at) OVER steps) - epoch_us(updated_at) AS micros
        FROM stays WINDOW steps AS (PARTITION BY order_id ORDER BY updated_at))
    SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
           avg(micros) / 3.6e9 AS avg_hours
    FROM moves WHERE to_status IS NOT NULL GROUP BY ALL"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE contacts AS (
        SELECT customer_id, unnest([
            'e' || translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            'p' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')]) AS contact
        FROM ({_CURRENT_CUSTOMERS})),
    links AS (
        SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
        FROM contacts a JOIN contacts b USING (contact)),
    reached(customer_id, other) AS (
        FROM links UNION SELECT customer_id, there FROM reached JOIN links ON here = other)
    SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size
    FROM reached GROUP BY customer_id"""

REPEATED_CHARGES = f"""
    SELECT payment_id, order_id, amount, payment_ts,
           lag(payment_id) OVER series AS previous_payment_id,
           lag(payment_ts) OVER series AS previous_payment_ts
    FROM ({LATEST["payments"]}) WHERE payment_status = 'SUCCESS'
    WINDOW series AS (PARTITION BY order_id, amount, payment_mode ORDER BY payment_ts, payment_id)
    QUALIFY payment_ts <= previous_payment_ts + INTERVAL 600 SECOND"""

_PAYMENTS_AND_REFUNDS = """
    FROM payment_feed
    WHERE (amount > 0 OR payment_status = 'REFUNDED' AND amount < 0) AND COLUMNS(*) IS NOT NULL"""

NET_PAYMENTS = f"""
    SELECT order_id, order_status,
           sum(if(payment_status = 'SUCCESS', amount, 0))::DECIMAL(22,2) AS success_paid,
           (-sum(least(amount, 0)))::DECIMAL(22,2) AS refunded,
           (success_paid - refunded)::DECIMAL(23,2) AS net_paid
    FROM ({SALES_FACT}) JOIN ({latest("payments", _PAYMENTS_AND_REFUNDS)}) USING (order_id)
    GROUP BY order_id, order_status HAVING min(amount) < 0"""

PARCELS = f"""
    WITH tracked AS ({LATEST["shipments"]}),
    pickups AS (
        SELECT order_id, coalesce(carrier, 'UNKNOWN') AS carrier, event_ts AS pickup_ts
        FROM tracked WHERE status = 'PICKED_UP'
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts, shipment_event_id) = 1)
    SELECT p.*, min(event_ts) AS delivered_ts,
           (epoch_us(min(event_ts)) - epoch_us(pickup_ts)) / 3.6e9 AS hours
    FROM pickups p LEFT JOIN (FROM tracked WHERE status = 'DELIVERED') d
      ON d.order_id = p.order_id AND event_ts >= pickup_ts
    GROUP BY p.order_id, p.carrier, pickup_ts"""

CARRIER_PERFORMANCE = f"""
    SELECT carrier, count(*) AS parcels, count(hours) AS delivered_parcels, avg(hours) AS avg_hours,
           list(hours ORDER BY hours NULLS LAST)[(count(hours) + 1) // 2] AS median_hours,
           list(hours ORDER BY hours NULLS LAST)[(9 * count(hours) + 9) // 10] AS p90_hours
    FROM ({PARCELS}) GROUP BY carrier"""

PRICE_HISTORY = f"""
    SELECT product_id, (row_number() OVER in_time)::INT AS version_no, price,
           updated_at AS effective_from,
           lead(updated_at, 1, TIMESTAMP '9999-12-31') OVER in_time AS effective_to,
           lead(updated_at) OVER in_time IS NULL AS is_current
    FROM (FROM ({latest("products", VALID["products"], "product_id, updated_at")})
          QUALIFY price IS DISTINCT FROM
                  lag(price) OVER (PARTITION BY product_id ORDER BY updated_at))
    WINDOW in_time AS (PARTITION BY product_id ORDER BY updated_at)"""

_IN_TRANSIT_STATUSES = (
    "'picked_up', 'in_transit', 'out_for_delivery', 'delivery_failed'"
)

STATUS_CONFLICTS = f"WITH fact AS MATERIALIZED ({SALES_FACT}) " + " UNION ALL ".join(
    f"""SELECT order_id, order_status, shipment_status, latest_shipment_ts, '{conflict}' AS conflict
        FROM fact WHERE lower(trim(order_status, ' ')) IN ({order_statuses})
                    AND lower(trim(coalesce(shipment_status, '-'), ' ')) IN ({shipment_statuses})"""
    for conflict, order_statuses, shipment_statuses in (
        ("under way but not shipped", "'placed', 'confirmed'", _IN_TRANSIT_STATUSES),
        ("delivered but still open", "'placed', 'confirmed', 'shipped'", "'delivered'"),
        ("returned but still open", "'placed', 'confirmed', 'shipped'", "'returned'"),
        ("shipped without tracking", "'shipped', 'delivered', 'returned'", "'-'"),
        (
            "delivery not confirmed",
            "'delivered'",
            f"{_IN_TRANSIT_STATUSES}, 'returned'",
        ),
        ("cancelled but under way", "'cancelled'", _IN_TRANSIT_STATUSES),
        ("cancelled but delivered", "'cancelled'", "'delivered'"),
        ("return not confirmed", "'returned'", f"{_IN_TRANSIT_STATUSES}, 'delivered'"),
    )
)
