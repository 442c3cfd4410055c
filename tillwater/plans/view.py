"""Silver computed on the fly from Bronze rows, for reports that have no lakehouse to read."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.literals import timestamp_literal
from tillwater.model import DIMENSIONS, ENTITIES, ORDERS, PAYMENTS, SHIPMENTS, Entity
from tillwater.operators.joins import skew_safe_join, filter_by_values
from tillwater.operators.parents import IS_ORPHAN, MISSING_PARENTS_COLUMN
from tillwater.operators.quality import valid_rows
from tillwater.operators.versions import latest_in_place, latest_per_key
from tillwater.plans.sales import ORDER_LINKS, SalesSources
from tillwater.plans.silver import flag_orphans
from tillwater.runtime import materialize_if_expensive
from tillwater.sources.dataset import Feeds


class SilverView:
    """A view equivalent to an initial Silver load of ``feeds`` on the business date ``today``."""

    def __init__(self, feeds: Feeds, today: date):
        self.feeds = feeds
        self.today = today
        self._keys: dict[Entity, DataFrame] = {}

    def valid(self, entity: Entity) -> DataFrame:
        return valid_rows(self.feeds[entity], entity.rules, self.today)

    def latest(self, entity: Entity) -> DataFrame:
        """Return the latest valid row per key, including orphans."""
        return self._latest(entity, [entity.key])

    def versions(self, entity: Entity) -> DataFrame:
        """Deduplicate valid rows by key and version timestamp, keeping the latest correction."""
        return self._latest(entity, [entity.key, entity.version])

    def flagged(self, entity: Entity) -> DataFrame:
        """Return the latest rows, flagged with any missing parents."""
        return self._flag(self.latest(entity), entity, self.feeds[entity])

    def accepted(self, entity: Entity) -> DataFrame:
        """Return the latest rows, excluding orphans."""
        return (
            self.flagged(entity).where(f"NOT {IS_ORPHAN}").drop(MISSING_PARENTS_COLUMN)
        )

    def keys(self, entity: Entity) -> DataFrame:
        """Return the distinct business keys of the accepted rows."""
        if entity not in self._keys:
            self._keys[entity] = materialize_if_expensive(
                self.accepted(entity).select(entity.key)
            )
        return self._keys[entity]

    def recent(self, entity: Entity, after: datetime) -> DataFrame:
        """Return the latest rows with a version timestamp later than ``after``, including orphans.

        Older rows cannot supersede these, so the filter is pushed down to the scan.
        """
        return SilverView({entity: self._since(entity, after)}, self.today).latest(
            entity
        )

    def times(self, entity: Entity, after: datetime) -> DataFrame:
        """Return all Silver row timestamps later than ``after``, using the Silver column name."""
        feed = self._since(entity, after)
        if entity.keeps_history:
            df = valid_rows(feed, entity.rules, self.today)
        else:
            df = self._flag(self.recent(entity, after), entity, feed).where(
                f"NOT {IS_ORPHAN}"
            )
        return df.selectExpr(f"{entity.version} AS {entity.silver_time}")

    def shop(self) -> SalesSources:
        latest = {entity.name: self.latest(entity) for entity in ENTITIES}
        return SalesSources(**latest, order_profile=self.feeds[ORDERS])

    def bulk_shop(self) -> SalesSources:
        """Return sales sources for a full fact build, trading extra scans for far less shuffle."""
        details = {
            e.name: self._latest(e, [e.key], latest_in_place)
            for e in (PAYMENTS, SHIPMENTS)
        }
        orders = self._latest(
            ORDERS, [ORDERS.key], partial(latest_per_key, in_buckets=True)
        )
        join_keys = orders.select(*ORDER_LINKS)
        return replace(self.shop(), **details, orders=orders, order_links=join_keys)

    def around_orders(self, order_ids: DataFrame) -> SilverView:
        """Return a view with the same results for ``order_ids`` without deduplicating other orders.

        A correction can reassign a payment or event to another order, so all of its versions are
        kept if any of them references one of the ``order_ids``. The IDs must be distinct.
        """
        feeds = dict(self.feeds)
        feeds[ORDERS] = materialize_if_expensive(
            skew_safe_join(feeds[ORDERS], order_ids, "order_id", "left_semi")
        )
        for entity in (PAYMENTS, SHIPMENTS):
            matched = skew_safe_join(feeds[entity], order_ids, "order_id", "left_semi")
            keys = materialize_if_expensive(matched.select(entity.key).distinct())
            feeds[entity] = materialize_if_expensive(
                skew_safe_join(feeds[entity], keys, entity.key, "left_semi")
            )
        return SilverView(feeds, self.today)

    def of_orders(self, order_ids: Sequence[str]) -> SilverView:
        """Return a view of only the source rows for a few orders, using predicate pushdown."""
        predicate = F.col("order_id").isin(list(order_ids))
        feeds = {}
        feeds[ORDERS] = materialize_if_expensive(self.feeds[ORDERS].where(predicate))
        for entity in (*DIMENSIONS, PAYMENTS, SHIPMENTS):
            matched = (
                feeds[ORDERS]
                if entity in DIMENSIONS
                else self.feeds[entity].where(predicate)
            )
            keys = materialize_if_expensive(matched.select(entity.key).distinct())
            feeds[entity] = filter_by_values(self.feeds[entity], keys)
        return SilverView(feeds, self.today)

    def _since(self, entity: Entity, after: datetime) -> DataFrame:
        return self.feeds[entity].where(
            f"{entity.version} > {timestamp_literal(after)}"
        )

    def _flag(self, df: DataFrame, entity: Entity, source_df: DataFrame) -> DataFrame:
        parents = {parent.entity: self.keys(parent.entity) for parent in entity.parents}
        return flag_orphans(df, entity, parents, source_df)

    def _latest(
        self, entity: Entity, keys: list[str], deduplicate: Callable = latest_per_key
    ) -> DataFrame:
        # Drop the file name: it is only the final tiebreaker and would be a third of shuffle bytes.
        order_by = [
            name for name in entity.recency if name not in (*keys, "_source_file")
        ]
        return deduplicate(self.valid(entity).drop("_source_file"), keys, order_by)
