"""End-to-end pipeline tests: interruptions at every commit, outages, and the CLI."""

import json
from datetime import datetime

import pytest

from tests.datasets import write_dataset
from tests.helpers import collect_sorted
from tests.rows import day, make_row
from tillwater import cli
from tillwater.model import ENTITIES, ORDERS, PRODUCTS


def write_source_dataset(dataset_dir, *orders):
    control_rows = [
        {"source_table": e.name, "watermark_column": e.version, "is_active": True}
        for e in ENTITIES
    ]
    control_rows[ENTITIES.index(ORDERS)]["target_path"] = "landing/web-orders"
    feeds = {entity.feed: [make_row(entity)] for entity in ENTITIES}
    return write_dataset(
        dataset_dir, **feeds | {ORDERS.feed: list(orders)}, etl_control=control_rows
    )


def test_cli_sets_up_runs_and_validates_lakehouse(lake, tmp_path, capsys):
    def run_cli(day_num, *args):
        capsys.readouterr()
        exit_code = cli.main(
            ["--lake", str(lake.root), "--time", str(day(day_num)), *args]
        )
        return exit_code, capsys.readouterr().out

    future_order = make_row(ORDERS, order_id="O2", updated_at=datetime(2028, 1, 1))
    shipped_order = make_row(ORDERS, order_status="SHIPPED", updated_at=day(21))
    run_cli(
        20,
        "extract",
        "--full",
        "--dataset",
        write_source_dataset(tmp_path / "a", make_row(ORDERS), future_order),
    )
    run_cli(20, "setup")
    exit_code, metrics_json = run_cli(20, "validate")
    assert (exit_code, json.loads(metrics_json)["missing_orders"]) == (1, 2)

    run_cli(
        22,
        "run",
        "--dataset",
        write_source_dataset(tmp_path / "b", shipped_order, future_order),
    )
    assert collect_sorted(lake.serving.read(), "order_status") == ["PLACED", "SHIPPED"]
    assert len(run_cli(23, "rebuild")[1].splitlines()) == 1
    run_cli(23, "serve")
    assert (
        "serving/fact_sales/data/"
        in run_cli(23, "compact", "served_sales", "fact_orders")[1]
    )
    assert run_cli(23, "validate")[0] == 0
    trace_output = run_cli(23, "trace", "order_id", "O1")[1].replace(" ", "")
    assert all(
        line in trace_output
        for line in ("bronze_orders|2", "orphan_orders|0", "served_sales|1")
    )
    assert "Kitchen" in run_cli(23, "report", "revenue")[1]
    assert "O1|SHIPPED" in run_cli(23, "lookup", "O1")[1]
    control_output = run_cli(23, "control", "--dataset", str(tmp_path / "b"))[1]
    assert (
        f"2|orders|updated_at|2028-01-01 00:00:00|SUCCESS|{day(21)}" in control_output
    )
    assert "shipments" in run_cli(23, "status")[1]
    assert (
        "SHIPPED"
        in run_cli(23, "sql", "SELECT * FROM served_sales WHERE order_id = 'O1'")[1]
    )

    rebuilt_version = lake.gold.snapshot().version
    run_cli(24, "extract", "--dataset", str(tmp_path / "b"))
    run_cli(24, "load", "--dataset", str(tmp_path / "b"))
    assert lake.gold.snapshot().version == rebuilt_version
