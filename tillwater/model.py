"""The retail data model: five source entities, their quality rules, and the sales fact table.

All jobs are driven by these declarations, so each column and rule is defined in one place.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from tillwater.operators.quality import (
    QualityRule,
    matches,
    not_future,
    not_negative,
    positive,
    required,
)
from tillwater.operators.versions import former

Columns = dict[str, str]

AUDIT_COLUMNS: Columns = {"_ingested_at": "timestamp_ntz", "_source_file": "string"}
LOG_COLUMNS: Columns = {
    "log_position": "bigint",
    "op": "string",
    "committed_at": "timestamp_ntz",
}
FORMER_ORDER = former("order_id")


@dataclass(frozen=True)
class RunContext:
    """The logical time of a run. Jobs never read the wall clock, so retries are deterministic.

    ``time`` is the timestamp for new rows and the end of the extract window. Dates after ``today``
    are treated as future dates.
    """

    time: datetime
    today: date

    @classmethod
    def at(cls, run_time: datetime) -> RunContext:
        return cls(run_time, run_time.date())


@dataclass(frozen=True)
class ForeignKey:
    """A required reference to a parent's business key, with the error message for violations."""

    entity: Entity
    reason: str


@dataclass(frozen=True, eq=False)
class Entity:
    """A source table. Its first column is the business key; ``version`` names its change timestamp.

    An *order detail*, such as a payment, belongs to an order and can be reassigned to another.
    """

    name: str
    feed: str
    silver_table: str
    columns: Columns
    version: str
    rules: tuple[QualityRule, ...]
    parents: tuple[ForeignKey, ...] = ()
    keeps_history: bool = False
    is_order_detail: bool = False

    def __repr__(self) -> str:
        return f"Entity({self.name})"

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name not in (self.key, self.version)]

    @property
    def bronze_columns(self) -> Columns:
        return self.columns | AUDIT_COLUMNS

    @property
    def log_columns(self) -> Columns:
        """The change log schema. For deletes, the key is the only required source column."""
        return LOG_COLUMNS | self.columns | {"_ingested_at": "timestamp_ntz"}

    @property
    def merged_columns(self) -> Columns:
        """The columns of a table with one row per key. An order detail remembers the order of the
        row that it replaced, so that both orders can be rebuilt without searching older data.
        """
        return self.bronze_columns | (
            {FORMER_ORDER: "string"} if self.is_order_detail else {}
        )

    @property
    def recency(self) -> list[str]:
        """The columns that sort a key's rows from oldest to newest. Only identical rows tie."""
        return [self.version, "_ingested_at", *self.attributes, "_source_file"]

    @property
    def silver_time(self) -> str:
        """The Silver column that control watermarks are compared with."""
        return "effective_from" if self.keeps_history else self.version


# Requires exactly one "@", a non-empty local part, a dot inside the domain, and no whitespace.
EMAIL_PATTERN = r"[^@\s]+@[^@\s]+\.[^@\s]+"

CUSTOMERS = Entity(
    name="customers",
    feed="customer_feed",
    silver_table="dim_customers",
    columns={
        "customer_id": "bigint",
        "customer_name": "string",
        "email": "string",
        "phone": "string",
        "city": "string",
        "state": "string",
        "country": "string",
        "signup_date": "date",
        "updated_at": "timestamp_ntz",
    },
    version="updated_at",
    rules=(
        *required("customer_id", "customer_name", "email"),
        matches("email", EMAIL_PATTERN),
        *required("country", "signup_date", "updated_at"),
        not_future("signup_date"),
    ),
    keeps_history=True,
)

PRODUCTS = Entity(
    name="products",
    feed="product_feed",
    silver_table="dim_products",
    columns={
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "price": "decimal(12,2)",
        "currency": "string",
        "launch_date": "date",
        "updated_at": "timestamp_ntz",
    },
    version="updated_at",
    rules=(
        *required("product_id", "product_name", "category", "price", "currency"),
        *required("launch_date", "updated_at"),
        not_negative("price"),
    ),
)

ORDERS = Entity(
    name="orders",
    feed="order_feed",
    silver_table="fact_orders",
    columns={
        "order_id": "string",
        "customer_id": "bigint",
        "product_id": "string",
        "quantity": "int",
        "order_date": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "order_status": "string",
    },
    version="updated_at",
    rules=(
        *required("order_id", "customer_id", "product_id", "quantity"),
        *required("order_date", "updated_at", "order_status"),
        positive("quantity"),
    ),
    parents=(
        ForeignKey(CUSTOMERS, "customer_id does not exist"),
        ForeignKey(PRODUCTS, "product_id does not exist"),
    ),
)

_ORDER_PARENT = ForeignKey(ORDERS, "order_id does not exist in fact_orders")

PAYMENTS = Entity(
    name="payments",
    feed="payment_feed",
    silver_table="fact_payments",
    columns={
        "payment_id": "string",
        "order_id": "string",
        "amount": "decimal(12,2)",
        "payment_mode": "string",
        "payment_ts": "timestamp_ntz",
        "payment_status": "string",
    },
    version="payment_ts",
    rules=(
        *required("payment_id", "order_id", "amount"),
        *required("payment_mode", "payment_ts", "payment_status"),
        positive("amount"),
    ),
    parents=(_ORDER_PARENT,),
    is_order_detail=True,
)

SHIPMENTS = Entity(
    name="shipments",
    feed="shipment_feed",
    silver_table="fact_shipment_events",
    columns={
        "shipment_event_id": "string",
        "order_id": "string",
        "event_ts": "timestamp_ntz",
        "status": "string",
        "carrier": "string",
    },
    version="event_ts",
    rules=required("shipment_event_id", "order_id", "event_ts", "status"),
    parents=(_ORDER_PARENT,),
    is_order_detail=True,
)

DIMENSIONS = (CUSTOMERS, PRODUCTS)
# Entities in a tier depend only on earlier tiers, so they can be processed in parallel.
DEPENDENCY_TIERS = (DIMENSIONS, (ORDERS,), (PAYMENTS, SHIPMENTS))
ENTITIES = tuple(entity for tier in DEPENDENCY_TIERS for entity in tier)
ENTITY_BY_NAME = {entity.name: entity for entity in ENTITIES}

SALES_COLUMNS: Columns = {
    "order_id": "string",
    "order_date": "timestamp_ntz",
    "order_status": "string",
    "customer_id": "bigint",
    "customer_name": "string",
    "city": "string",
    "state": "string",
    "country": "string",
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "unit_price": "decimal(12,2)",
    "quantity": "int",
    "gross_revenue": "decimal(24,2)",
    "total_paid": "decimal(22,2)",
    "latest_payment_ts": "timestamp_ntz",
    "shipment_status": "string",
    "shipment_carrier": "string",
    "latest_shipment_ts": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    "_ingested_at": "timestamp_ntz",
}

# The columns used to detect changes between two builds of the same order.
SALES_CONTENT_COLUMNS = [
    name for name in SALES_COLUMNS if name not in ("order_id", "_ingested_at")
]

EXTRACT_CONTROL_COLUMNS: Columns = {
    "source_table": "string",
    "watermark_column": "string",
    "last_watermark": "timestamp_ntz",
    "target_path": "string",
    "is_active": "boolean",
}

RUN_CONTROL_COLUMNS: Columns = {
    "source_name": "string",
    "watermark_column": "string",
    "last_watermark": "timestamp_ntz",
    "status": "string",
}


def with_ancestors(*entities: Entity) -> list[Entity]:
    """Return the given entities and their transitive dependencies, parents first."""
    needed = set(entities)
    for entity in reversed(ENTITIES):
        if entity in needed:
            needed.update(parent.entity for parent in entity.parents)
    return [entity for entity in ENTITIES if entity in needed]


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
