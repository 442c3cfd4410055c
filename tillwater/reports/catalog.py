"""Registry of reports that can be run by name against a stored lakehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillwater.model import ENTITIES, SHIPMENTS
from tillwater.plans.gold import stored_shop
from tillwater.plans.lake import Lake
from tillwater.plans.view import SilverView
from tillwater.reports import arrivals, errors, feeds, payments, sales, timeline
from tillwater.reports.deliveries import carrier_performance, build_parcels
from tillwater.reports.identity import cluster_customer_identities

_BRONZE_REPORTS = {
    "rules": lambda view: feeds.rule_scorecard(view.feeds, view.today),
    "files": lambda view: feeds.file_quality(view.feeds, view.today),
    "duplicates": lambda view: feeds.count_duplicate_keys(view.feeds),
    "skew": lambda view: feeds.find_hot_join_keys(view.feeds),
    "profile": lambda view: feeds.profile_columns(view.feeds),
    "spellings": lambda view: feeds.find_spelling_variants(view.feeds),
    "freshness": lambda view: arrivals.daily_freshness(view.feeds),
    "volume-alerts": lambda view: arrivals.volume_alerts(view.feeds, view.today),
    "lag": lambda view: arrivals.ingest_lag(view.feeds),
    "layers": feeds.reconcile_layers,
    "orphan-causes": errors.orphan_causes,
    "orphan-waits": errors.parent_waits,
    "prices": timeline.price_history,
    "price-drift": timeline.price_at_order,
    "status-transitions": timeline.status_transitions,
    # Include charges and parcels even if their order is missing from Silver.
    "double-charges": payments.repeated_charges,
    "carriers": lambda view: carrier_performance(build_parcels(view.latest(SHIPMENTS))),
}
_ERROR_REPORTS = {"rejected": errors.rule_failures, "orphans": errors.orphan_resolution}
_SILVER_REPORTS = {
    "regions": sales.regional_revenue,
    "top-products": sales.top_products,
    "settlement": sales.settlement,
    "buyers": sales.monthly_buyers,
    "identities": lambda shop: cluster_customer_identities(shop.customers),
}
_GOLD_REPORTS = {
    "revenue": sales.monthly_revenue,
    "status-conflicts": sales.status_conflicts,
}

REPORT_NAMES = sorted(
    [*_BRONZE_REPORTS, *_ERROR_REPORTS, *_SILVER_REPORTS, *_GOLD_REPORTS]
)


def run_report(lake: Lake, name: str, today: date) -> DataFrame:
    """Run the named report against the most refined layer that has the data it needs."""
    if name in _GOLD_REPORTS:
        return _GOLD_REPORTS[name](lake.gold.read())
    if name in _SILVER_REPORTS:
        return _SILVER_REPORTS[name](stored_shop(lake))
    if name in _ERROR_REPORTS:
        return _ERROR_REPORTS[name](lake)
    return _BRONZE_REPORTS[name](
        SilverView({e: lake.bronze(e).read() for e in ENTITIES}, today)
    )
