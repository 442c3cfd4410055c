"""Tests for reports against hand-computed results. All files and orders are synthetic."""

from decimal import Decimal
from random import Random

from tests.helpers import assert_matches_sql, collect_sorted
from tests.rows import day, feed, make_df, make_silver_view
from tillwater.model import ORDERS, PAYMENTS, SALES_COLUMNS
from tillwater.queries.ingest_sql import REPEATED_FILES
from tillwater.reports import arrivals, landing, payments, sales, timeline
from tillwater.runtime import small_frame
from tillwater.sources.dataset import LINE_COLUMNS


def test_volume_alerts_cover_every_day_of_long_or_ongoing_outage(spark):
    ingest_days = [*[1] * 9, *[2, 3, 34] * 3, 35, *[36] * 7]
    feeds = {
        ORDERS: feed(
            spark, ORDERS, *({"_ingested_at": day(day_num)} for day_num in ingest_days)
        ),
        PAYMENTS: feed(spark, PAYMENTS, {"_ingested_at": day(1)}),
    }
    alerts_df = arrivals.volume_alerts(feeds, today=day(38).date())
    assert collect_sorted(
        alerts_df, "source_name", "ingest_date", "usual_rows", "alert"
    ) == [
        *(("orders", day(day_num).date(), 3, "no load") for day_num in range(4, 34)),
        ("orders", day(35).date(), 3, "low volume"),
        ("orders", day(36).date(), 3, "high volume"),
        ("orders", day(37).date(), 3, "no load"),
        *(
            ("payments", day(day_num).date(), None, "no load")
            for day_num in range(2, 38)
        ),
    ]


def test_detects_duplicate_file_when_original_overlaps_earlier_file(spark):
    files = {
        "initial/first.csv": range(100),
        "incremental/a_20250101000000.csv": range(100),
        "incremental/z_20250102000000.csv": range(85, 185),
        "incremental/c_20250103000000.csv": range(85, 185),
        "incremental/d_20250104000000.csv": range(90, 190),
    }
    lines = [
        (path, value + 2, str(value))
        for path, content in files.items()
        for value in content
    ]
    duplicates_df = landing.find_duplicate_files(
        small_frame(spark, lines, LINE_COLUMNS)
    )
    first, a, z, c, d = files
    actual = collect_sorted(
        duplicates_df, "file_path", "repeats_file", "repeated_lines"
    )
    assert actual == [(a, first, 100), (c, z, 100), (d, z, 95)]


def test_detects_corrupted_duplicate_file_when_original_has_no_new_lines(spark):
    files = {
        "incremental/a_20250101000000.csv": range(50),
        "incremental/a_20250102000000.csv": range(50, 100),
        "incremental/b_20250103000000.csv": range(100),
        # Simulate a corrupted last line.
        "incremental/c_20250104000000.csv": [*range(99), "9#"],
    }
    lines = [
        (path, n, str(value))
        for path, content in files.items()
        for n, value in enumerate(content, 2)
    ]
    duplicates_df = landing.find_duplicate_files(
        small_frame(spark, lines, LINE_COLUMNS)
    )
    *_, b, c = files
    assert collect_sorted(duplicates_df, *duplicates_df.columns) == [(c, b, 99, 100)]


def test_duplicate_files_match_pairwise_comparison(large_spark, tmp_path):
    rng, file_contents = Random(5), [list(range(hour, hour + 24)) for hour in range(30)]
    file_contents += [[7], list(range(100, 110)), list(range(100, 400))]
    # Simulate redeliveries: complete, missing lines, or with about 10% of their lines corrupted.
    for _ in range(120):
        original = rng.choice(file_contents)
        drop_count = rng.choice([0, 0, 1, len(original) // 10, len(original) // 10 + 1])
        corrupted_lines = rng.sample(range(10**6), rng.choice([0, drop_count]))
        file_contents.append(
            rng.sample(original, max(len(original) - drop_count, 1)) + corrupted_lines
        )
    timestamp_suffixes = [
        "",
        *(f"_202501{day_num:02}000000" for day_num in range(1, 20)),
    ]
    files = {
        f"s{n}{rng.choice(timestamp_suffixes)}.csv": content
        for n, content in enumerate(file_contents)
    }
    lines = [
        (path, n, str(value))
        for path, content in files.items()
        for n, value in enumerate(content, 2)
    ]
    lines_df = small_frame(large_spark, lines, LINE_COLUMNS)
    lines_df.write.parquet(str(tmp_path / "landing_lines.parquet"))
    assert_matches_sql(landing.find_duplicate_files(lines_df), REPEATED_FILES, tmp_path)


def test_net_of_refunds_uses_only_latest_payment_version(spark):
    refund = {"amount": Decimal(-5), "payment_status": "REFUNDED"}
    correction = {"payment_id": "T3", "amount": Decimal(5), "payment_ts": day(9)}
    rows = [
        {},
        {"payment_id": "T2", **refund},
        {"payment_id": "T3", **refund},
        correction,
    ]
    net_df = payments.net_of_refunds(make_silver_view(spark, payments=rows))
    assert collect_sorted(net_df, "success_paid", "refunded", "net_paid") == [
        (25, 5, 20)
    ]


def test_status_conflicts_compare_normalized_statuses(spark):
    statuses = {
        "DELIVERED": "delivered ",
        "placed": "IN_TRANSIT",
        "SHIPPED": None,
        "PLACED": None,
    }
    rows = [
        {"order_status": order, "shipment_status": shipment}
        for order, shipment in statuses.items()
    ]
    fact_df = make_df(spark, SALES_COLUMNS, rows)
    assert collect_sorted(
        sales.status_conflicts(fact_df), "order_status", "conflict"
    ) == [
        ("SHIPPED", "shipped without tracking"),
        ("placed", "under way but not shipped"),
    ]


def test_flags_repeated_charge_within_ten_minutes_of_previous(spark):
    rows = (
        {"payment_id": f"T{n}", "payment_ts": day(3, minutes=n)} for n in (0, 10, 21)
    )
    charges_df = payments.repeated_charges(make_silver_view(spark, payments=list(rows)))
    assert collect_sorted(charges_df, "payment_id", "previous_payment_id") == [
        ("T10", "T0")
    ]


def test_order_uses_price_and_address_as_of_order_date(spark):
    later_update = {"updated_at": day(5)}
    view = make_silver_view(
        spark,
        products=[{}, {"price": Decimal(13), **later_update}],
        customers=[{}, {"city": "Birch", **later_update}],
    )
    assert collect_sorted(
        timeline.price_at_order(view), "revenue_at_order", "revenue_drift"
    ) == [(20, 6)]
    assert collect_sorted(timeline.customer_at_order(view), "city", "moved_since") == [
        ("Aston", True)
    ]


def test_status_duration_is_measured_from_its_first_version(spark):
    versions = [
        {},
        {"updated_at": day(3)},
        {"updated_at": day(4), "order_status": "SHIPPED"},
    ]
    transitions_df = timeline.status_transitions(
        make_silver_view(spark, orders=versions)
    )
    assert collect_sorted(transitions_df, *transitions_df.columns) == [
        ("PLACED", "SHIPPED", 1, 1, 48)
    ]


def test_revenue_change_compares_only_consecutive_calendar_months(spark):
    rows = [
        {"order_date": day(n), "gross_revenue": n, "category": "K"}
        for n in (1, 2, 40, 100)
    ]
    revenue_df = sales.monthly_revenue(make_df(spark, SALES_COLUMNS, rows))
    assert collect_sorted(revenue_df, "gross_revenue", "revenue_change") == [
        (3, None),
        (40, 37),
        (100, None),
    ]
