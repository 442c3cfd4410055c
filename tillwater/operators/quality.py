"""Row-level data quality rules for splitting data into valid and rejected rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillwater.functions.compare import fingerprint
from tillwater.functions.literals import quoted

REJECT_COLUMNS = {
    "dq_reason": "string",
    "dq_pass": "boolean",
    "dq_record_id": "string",
    "error_type": "string",
}


@dataclass(frozen=True)
class QualityRule:
    """A SQL condition that valid rows satisfy, and the reason recorded for rows that fail it.

    The condition must never evaluate to null. ``:today`` is replaced with the run's business date.
    """

    reason: str
    condition: str

    @property
    def depends_on_date(self) -> bool:
        return ":today" in self.condition

    def holds(self, business_date: date) -> str:
        return "(" + self.condition.replace(":today", f"DATE '{business_date}'") + ")"


def required(*columns: str) -> tuple[QualityRule, ...]:
    """Build a not-null rule for each column. Empty strings do not count as null."""
    return tuple(
        QualityRule(f"{column} is null", f"{column} IS NOT NULL") for column in columns
    )


def matches(column: str, pattern: str) -> QualityRule:
    """Require the entire value to match a regular expression."""
    return _value_rule(f"invalid {column}", column, rf"RLIKE r'\A(?:{pattern})\z'")


def positive(column: str) -> QualityRule:
    """Require the value to be greater than zero."""
    return _value_rule(f"{column} is not positive", column, "> 0")


def not_negative(column: str) -> QualityRule:
    """Require the value to be zero or greater."""
    return _value_rule(f"{column} is negative", column, ">= 0")


def not_future(column: str) -> QualityRule:
    """Require the date to be on or before the run's business date."""
    return _value_rule(f"{column} is future", column, "<= :today")


def _value_rule(reason: str, column: str, predicate: str) -> QualityRule:
    """Build a rule that allows nulls, so a missing value is reported only by ``required``."""
    return QualityRule(reason, f"{column} IS NULL OR {column} {predicate}")


def build_pass_condition(rules: Sequence[QualityRule], business_date: date) -> str:
    """Combine all rules with AND into a predicate that Spark can push down to a Parquet scan."""
    return "(" + " AND ".join(rule.holds(business_date) for rule in rules) + ")"


def valid_rows(
    df: DataFrame, rules: Sequence[QualityRule], business_date: date
) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.where(build_pass_condition(rules, business_date))


def with_dq_result(
    df: DataFrame, rules: Sequence[QualityRule], business_date: date
) -> DataFrame:
    """Add ``dq_reason`` (failure reasons in rule order) and ``dq_pass``."""
    reasons = ", ".join(
        f"if({rule.holds(business_date)}, NULL, {quoted(rule.reason)})"
        for rule in rules
    )
    return df.selectExpr(
        "*",
        f"concat_ws('; ', {reasons}) AS dq_reason",
        f"{build_pass_condition(rules, business_date)} AS dq_pass",
    )


def get_rejected_rows(
    df: DataFrame, rules: Sequence[QualityRule], business_date: date
) -> DataFrame:
    """Return rows that fail any rule as error records, each identified by a content fingerprint."""
    rejected_df = with_dq_result(
        df.where(f"NOT {build_pass_condition(rules, business_date)}"),
        rules,
        business_date,
    )
    return rejected_df.selectExpr(
        "*",
        f"{fingerprint(df.columns)} AS dq_record_id",
        "'DATA_QUALITY' AS error_type",
    )
