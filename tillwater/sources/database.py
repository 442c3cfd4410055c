"""JDBC reader for the shop's operational database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwater.model import EXTRACT_CONTROL_COLUMNS, Entity
from tillwater.operators.conform import conform_to_schema


@dataclass(frozen=True)
class Database:
    """A database with one table named after each source, plus the ``etl_control`` table.

    ``options``, such as credentials, are passed to Spark's JDBC reader. Source reads are range
    partitioned on the version timestamp and use up to ``connections`` concurrent connections.
    Timestamps keep their wall-clock value if the session and JVM time zones match; use UTC for both.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def source(self, entity: Entity, predicate: str = "true") -> DataFrame:
        """Read the source rows matching ``predicate``, which Spark pushes down to the database."""
        version_column = entity.version
        bounds_df = (
            self.load(entity.name)
            .where(predicate)
            .selectExpr(f"min({version_column})", f"max({version_column})")
        )
        df = self.load(entity.name, self._split(version_column, *bounds_df.first()))
        return conform_to_schema(df.where(predicate), entity.columns)

    def etl_control(self) -> DataFrame:
        return conform_to_schema(self.load("etl_control"), EXTRACT_CONTROL_COLUMNS)

    def load(self, table: str, options: Mapping[str, str] | None = None) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            **self.options, **(options or {})
        )
        return reader.options(url=self.url, dbtable=table).load()

    def _split(
        self, column: str, lower_bound: datetime | None, upper_bound: datetime | None
    ) -> dict[str, str]:
        """Build JDBC partitioning options. Null and out-of-bounds timestamps are still read."""
        if lower_bound == upper_bound:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": lower_bound.isoformat(" "),
            "upperBound": upper_bound.isoformat(" "),
            "numPartitions": str(self.connections),
        }
