"""Tests that results are unchanged when tasks fail after producing output and are retried."""

from pyspark import TaskContext

from tests.helpers import collect_multiset
from tests.rows import day, feed
from tillwater.model import CUSTOMERS
from tillwater.operators.joins import skew_safe_join
from tillwater.plans.lake import Lake
from tillwater.plans.silver import (
    get_scd2_history,
    read_silver,
    insert_history_versions,
)


def inject_task_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


def versions(spark):
    """Return 300 versions of one customer, two thirds of them identical, in four partitions."""
    overrides = ({"updated_at": day(max(day_num, 200))} for day_num in range(300))
    return feed(spark, CUSTOMERS, *overrides).repartition(4)


def test_scd2_history_is_complete_with_unique_ids_after_task_retry(
    spark, large_spark, tmp_path
):
    lake = Lake(large_spark, str(tmp_path))
    table = lake.silver(CUSTOMERS)
    insert_history_versions(
        table, CUSTOMERS, inject_task_failure(versions(large_spark)), {}
    )
    history = get_scd2_history(CUSTOMERS)
    expected = collect_multiset(history.build(versions(spark)), *history.columns)
    assert collect_multiset(read_silver(lake, CUSTOMERS)) == expected
    assert len(collect_multiset(table.read(), *table.key)) == 300


def test_salted_join_matches_each_row_once_after_task_retry(large_spark):
    df = versions(large_spark)
    names_df = feed(large_spark, CUSTOMERS, {}).selectExpr(
        "customer_id", "customer_name AS found"
    )
    assert collect_multiset(
        skew_safe_join(inject_task_failure(df), names_df, "customer_id", like=df),
        "found",
    ) == {("Ana",): 300}
