"""Carrier delivery time metrics and predictions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.literals import timestamp_literal
from tillwater.functions.times import seconds_to_hours, seconds_between
from tillwater.operators.joins import skew_safe_join
from tillwater.operators.ordered import group_and_sort
from tillwater.runtime import materialize, materialize_if_expensive

# Parcel count at which a carrier's weekday or weekend median and overall median get equal weight.
_SHRINKAGE_PRIOR_COUNT = 20
_SERVICE = (
    "concat(if(weekday(CAST(pickup_ts AS date)) < 5, 'weekday ', 'weekend '), carrier)"
)


def build_parcels(events: DataFrame) -> DataFrame:
    """Return one row per picked-up order with its carrier, pickup and first subsequent delivery."""
    milestones = events.where("status IN ('PICKED_UP', 'DELIVERED')")
    milestones = materialize_if_expensive(
        milestones.drop("_ingested_at", "_source_file")
    )
    first_event_sql = "min(struct(event_ts, shipment_event_id, carrier))"
    pickups = (
        milestones.where("status = 'PICKED_UP'")
        .groupBy("order_id")
        .agg(
            F.expr(f"coalesce({first_event_sql}.carrier, 'UNKNOWN') AS carrier"),
            F.expr(f"{first_event_sql}.event_ts AS pickup_ts"),
        )
    )
    delivery_events = milestones.where("status = 'DELIVERED'").select(
        "order_id", "event_ts"
    )
    after_pickup = skew_safe_join(delivery_events, pickups, "order_id", "inner").where(
        "event_ts >= pickup_ts"
    )
    deliveries = after_pickup.groupBy("order_id").agg(
        F.expr("min(event_ts) AS delivered_ts")
    )
    return pickups.join(deliveries, "order_id", "left").selectExpr(
        "*", f"{seconds_between('pickup_ts', 'delivered_ts')} AS seconds"
    )


def carrier_performance(parcels: DataFrame) -> DataFrame:
    """Return parcel counts and the mean, median and p90 delivery hours for each carrier.

    The percentiles are exact and are derived from a distributed ranking of the parcels.
    """
    durations = materialize(parcels.select("carrier", "seconds"))
    carrier_stats = materialize_if_expensive(
        durations.groupBy("carrier").agg(
            F.expr("count(*) AS parcels"),
            F.expr("count(seconds) AS delivered_parcels"),
            F.expr(
                f"try_divide({seconds_to_hours('sum(seconds)')}, count(seconds)) AS avg_hours"
            ),
        )
    )
    ranked = (
        group_and_sort(durations.dropna(), ["carrier"], ["seconds"])
        .position("place")
        .rows()
    )

    def build_percentile_sql(percent: int) -> str:
        return seconds_to_hours(
            f"min(seconds) FILTER (WHERE 100 * place >= {percent} * delivered_parcels)"
        )

    with_counts = skew_safe_join(
        ranked, carrier_stats, "carrier", "inner", like=durations
    )
    percentiles = with_counts.groupBy("carrier").agg(
        F.expr(f"{build_percentile_sql(50)} AS median_hours"),
        F.expr(f"{build_percentile_sql(90)} AS p90_hours"),
    )
    return carrier_stats.join(percentiles, "carrier", "left")


@dataclass(frozen=True)
class DeliveryTimeModel:
    """Predicts delivery hours as the carrier's median, adjusted for weekday or weekend pickup.

    The median minimizes absolute error and is robust to outlier timestamps. It is estimated from a
    log-scale histogram with bins 1% wide, so even a 10,000-year range needs fewer than 2,000 bins.
    """

    overall_hours: float
    carriers: DataFrame
    services: DataFrame

    @classmethod
    def fit(cls, delivered_parcels: DataFrame) -> DeliveryTimeModel:
        binned = delivered_parcels.selectExpr(
            "*",
            f"{_SERVICE} AS service",
            f"floor(100 * log1p({seconds_to_hours('seconds')})) AS bin",
        )
        histogram = binned.groupBy("carrier", "service", "bin")
        histogram = materialize(
            histogram.agg(F.expr("count(*) AS n"), F.expr("sum(seconds) AS seconds"))
        )
        overall_row = _estimate_binned_medians(
            histogram.selectExpr("*", "0 AS fleet"), "fleet"
        ).first()
        overall_hours = overall_row.fleet_hours if overall_row else 0.0
        return cls(
            overall_hours,
            _estimate_binned_medians(histogram, "carrier"),
            _estimate_binned_medians(histogram, "service"),
        )

    def predict(self, parcels: DataFrame) -> DataFrame:
        """Add ``predicted_hours``, using only ``carrier`` and ``pickup_ts`` as inputs."""
        df = parcels.selectExpr("*", f"{_SERVICE} AS service")
        df = skew_safe_join(
            skew_safe_join(df, self.carriers, "carrier"), self.services, "service"
        )
        weight_sql = f"service_parcels / (service_parcels + {_SHRINKAGE_PRIOR_COUNT})"
        adjusted_hours_sql = (
            f"carrier_hours + {weight_sql} * (service_hours - carrier_hours)"
        )
        prediction_sql = (
            f"coalesce({adjusted_hours_sql}, carrier_hours, {self.overall_hours}D)"
        )
        return df.selectExpr(*parcels.columns, f"{prediction_sql} AS predicted_hours")


def backtest_deliveries(parcels: DataFrame, split_ts: datetime) -> DataFrame:
    """Train on parcels delivered before ``split_ts`` and predict those picked up at or after it."""
    parcels = materialize(parcels)
    model = DeliveryTimeModel.fit(
        parcels.where(f"delivered_ts < {timestamp_literal(split_ts)}")
    )
    return model.predict(
        parcels.where(f"pickup_ts >= {timestamp_literal(split_ts)}")
    ).selectExpr(
        "order_id",
        "carrier",
        "pickup_ts",
        f"{seconds_to_hours('seconds')} AS actual_hours",
        "predicted_hours",
    )


def _estimate_binned_medians(histogram: DataFrame, group_col: str) -> DataFrame:
    """Return each group's parcel count and the mean hours of the bin containing its median."""
    bins = histogram.groupBy(group_col, "bin").agg(
        F.expr("sum(n) AS n"), F.expr("sum(seconds) AS seconds")
    )
    cumulative_counts = bins.selectExpr(
        "*",
        f"sum(n) OVER (PARTITION BY {group_col} ORDER BY bin) AS so_far",
        f"sum(n) OVER (PARTITION BY {group_col}) AS total",
    )
    return cumulative_counts.where(
        "2 * (so_far - n) < total AND total <= 2 * so_far"
    ).selectExpr(
        group_col,
        f"total AS {group_col}_parcels",
        f"{seconds_to_hours('seconds')} / n AS {group_col}_hours",
    )
