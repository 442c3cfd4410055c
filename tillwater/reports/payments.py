"""Reports on duplicate charges, refunds and failure risk. ``payments`` has one row per payment."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.literals import timestamp_literal
from tillwater.model import ORDERS, PAYMENTS
from tillwater.operators.joins import skew_safe_join
from tillwater.operators.ordered import group_and_sort
from tillwater.operators.versions import latest_per_key
from tillwater.plans.view import SilverView
from tillwater.runtime import materialize

# Features the failure model uses in addition to the payment mode.
_RISK_FEATURES = {
    "amount_band": "floor(log(4, greatest(amount, 1)))",
    "day_part": "hour(payment_ts) DIV 3",
}
# Pseudocounts that shrink rare modes toward the overall rate and rare feature values to no effect.
_MODE_PRIOR = 2
_FEATURE_PRIOR = 25


def repeated_charges(view: SilverView, within_seconds: int = 600) -> DataFrame:
    """Return successful payments made shortly after one with the same order, amount and mode."""
    charges = view.latest(PAYMENTS).where("payment_status = 'SUCCESS'")
    group_cols = ["order_id", "amount", "payment_mode"]
    ordered = group_and_sort(
        charges, group_cols, ["payment_ts", "payment_id"], like=view.valid(PAYMENTS)
    )
    with_previous = ordered.previous("struct(payment_id, payment_ts)", "earlier").rows()
    duplicates = with_previous.where(
        f"payment_ts - earlier.payment_ts <= INTERVAL {within_seconds} SECONDS"
    )
    return duplicates.selectExpr(
        "payment_id",
        "order_id",
        "amount",
        "payment_ts",
        "earlier.payment_id AS previous_payment_id",
        "earlier.payment_ts AS previous_payment_ts",
    )


def net_of_refunds(view: SilverView) -> DataFrame:
    """Return refunded orders with their successful payment totals net of refunds.

    Refunds have negative amounts, so the quality rules exclude them from Silver and the fact table.
    This report treats them as regular versions and uses only the latest version of each payment.
    """
    is_refund_sql = "payment_status = 'REFUNDED' AND amount < 0"
    complete_rows = view.feeds[PAYMENTS].dropna(subset=list(PAYMENTS.columns))
    versions = complete_rows.where(f"amount > 0 OR {is_refund_sql}")
    totals = (
        latest_per_key(versions, [PAYMENTS.key], PAYMENTS.recency)
        .groupBy("order_id")
        .agg(
            F.expr("sum(if(payment_status = 'SUCCESS', amount, 0)) AS success_paid"),
            F.expr(f"sum(-amount) FILTER (WHERE {is_refund_sql}) AS refunded"),
        )
    )
    orders = view.accepted(ORDERS).select("order_id", "order_status")
    refunded_orders = orders.join(totals.where("refunded > 0"), "order_id")
    return refunded_orders.selectExpr("*", "success_paid - refunded AS net_paid")


@dataclass(frozen=True)
class FailureModel:
    """Models failure odds as the payment mode's base odds multiplied by one factor per feature.

    Each factor compares the observed failures for a feature value with those expected from payment
    mode alone. All parameters derive from one contingency table, so training is a single
    aggregation, and exact sums make the model deterministic on any cluster.
    """

    overall_rate: float
    mode_rates: DataFrame
    factors: dict[str, DataFrame]

    @classmethod
    def fit(cls, attempts: DataFrame) -> FailureModel:
        """Fit the model on payments with a boolean ``failed`` label column."""
        counts = _with_features(attempts).groupBy("payment_mode", *_RISK_FEATURES)
        counts = materialize(
            counts.agg(F.expr("count(*) AS n"), F.expr("count_if(failed) AS bad"))
        )
        (overall_rate,) = counts.selectExpr(
            "coalesce((sum(bad) + 1) / (sum(n) + 2), 0.5D)"
        ).first()
        mode_rates = counts.groupBy("payment_mode").agg(
            F.expr(
                f"(sum(bad) + {_MODE_PRIOR * overall_rate}D) / (sum(n) + {_MODE_PRIOR}) AS rate"
            )
        )
        expected_counts = skew_safe_join(
            counts, mode_rates, "payment_mode", "inner"
        ).selectExpr("*", "CAST(n * rate AS decimal(26,6)) AS expected")
        odds_ratio_sql = f"""double(sum(bad) + {_FEATURE_PRIOR}) / (sum(expected) + {_FEATURE_PRIOR})
            * (sum(n - expected) + {_FEATURE_PRIOR}) / (sum(n - bad) + {_FEATURE_PRIOR})"""
        factors = {
            name: expected_counts.groupBy(name).agg(
                F.expr(f"{odds_ratio_sql} AS {name}_factor")
            )
            for name in _RISK_FEATURES
        }
        return cls(overall_rate, mode_rates, factors)

    def score(self, payments: DataFrame) -> DataFrame:
        """Add ``failure_probability``, which lies strictly between 0 and 1."""
        df = skew_safe_join(_with_features(payments), self.mode_rates, "payment_mode")
        for name, factors in self.factors.items():
            df = skew_safe_join(df, factors, name)
        rate_sql = f"coalesce(rate, {self.overall_rate}D)"
        odds_terms = [
            f"{rate_sql} / (1 - {rate_sql})",
            *(f"coalesce({name}_factor, 1)" for name in self.factors),
        ]
        df = df.selectExpr("*", f"{' * '.join(odds_terms)} AS odds")
        return df.selectExpr(
            *payments.columns, "odds / (1 + odds) AS failure_probability"
        )


def backtest_failures(payments: DataFrame, split_ts: datetime) -> DataFrame:
    """Train on completed payment attempts before ``split_ts`` and score those at or after it."""
    completed = payments.where("payment_status IN ('SUCCESS', 'FAILED')")
    attempts = completed.selectExpr("*", "payment_status = 'FAILED' AS failed")
    model = FailureModel.fit(
        attempts.where(f"payment_ts < {timestamp_literal(split_ts)}")
    )
    scored = model.score(attempts.where(f"payment_ts >= {timestamp_literal(split_ts)}"))
    return scored.select("payment_id", "failed", "failure_probability")


def _with_features(payments: DataFrame) -> DataFrame:
    return payments.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _RISK_FEATURES.items())
    )
