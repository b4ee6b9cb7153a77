"""End-to-end CLI tests, from an empty warehouse to report generation."""

from __future__ import annotations

import pytest

from starmill.analytics.sales import SourceSales
from starmill.catalogue import ANALYSES, MODELS, WAREHOUSE_AUDITS
from starmill.cli import main
from starmill.model.entities import ORDERS
from starmill.queries.scenario import TODAY
from starmill.sources.raw import Sources
from starmill.streaming.inbox import Inbox
from tests.support.messy import make_messy_rows
from tests.support.rows import line, listed, make_master_data, order, write_sources


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        capsys.readouterr()
        main(command.split())
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def two_orders(spark, tmp_path):
    orders = [order(1), order(2, order_date="2024-03-15")]
    return write_sources(
        tmp_path,
        **make_master_data(
            orders=orders, order_details=[line(1), line(2, price="30.00")]
        ),
    )


@pytest.fixture(scope="module")
def messy(spark, tmp_path_factory):
    """Load a warehouse from messy data and return the source and warehouse directories."""
    source_dir = write_sources(
        tmp_path_factory.mktemp("messy"), **make_messy_rows(seed=6)
    )
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    main(
        f"initial-load --sources {source_dir} --warehouse {warehouse_dir} --date {TODAY}".split()
    )
    return source_dir, warehouse_dir


def test_layer_loads_daily_load_report_and_reset(run, two_orders, warehouse):
    warehouse_arg = f"--warehouse {warehouse.root}"
    run(
        f"load-bronze --strict --sources {two_orders} {warehouse_arg} --date 2024-03-10"
    )
    run(f"load-silver {warehouse_arg} --date 2024-03-10")
    run(f"load-gold {warehouse_arg} --date 2024-03-10")
    assert "|gold|orders_fact|1|1|10.00|" in run(f"audit counts {warehouse_arg}")
    assert "Invalidfuturedate" in run(
        f"show rejects/orders {warehouse_arg} --where order_id=2"
    )

    run(f"daily-load --sources {two_orders} {warehouse_arg} --date 2024-03-16")
    assert "|2024-03-16|20.00|100.00|NULL|NULL|NULL|0.00%|" in run(
        f"write-report {warehouse_arg} --date 2024-03-16"
    )

    run(f"reset gold {warehouse_arg}")
    assert "OnTime" not in run(f"show gold/orders_fact {warehouse_arg}")
    assert run(f"show gold/orders_fact {warehouse_arg} --load 4").count("OnTime") == 2


@pytest.mark.parametrize("name", ANALYSES)
def test_warehouse_analysis_matches_source_analysis(spark, run, messy, tmp_path, name):
    source_dir, warehouse_dir = messy
    run(
        f"analyse {name} --warehouse {warehouse_dir} --date {TODAY} --output {tmp_path}/result"
    )
    expected_df = ANALYSES[name](
        SourceSales(Sources.from_folder(spark, source_dir), TODAY)
    )
    assert listed(spark.read.parquet(f"{tmp_path}/result")) == listed(expected_df)


@pytest.mark.parametrize(
    "command",
    [*(f"predict {m}" for m in MODELS), *(f"audit {a}" for a in WAREHOUSE_AUDITS)],
)
def test_models_and_audits_run_on_stored_warehouse(
    spark, run, messy, tmp_path, command
):
    date_arg = f"--date {TODAY}" if command.startswith("predict") else ""
    run(f"{command} --warehouse {messy[1]} {date_arg} --output {tmp_path}/result")
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert not result_df.isEmpty()
    for label_column in {"churned", "delayed"} & set(result_df.columns):
        assert (None,) in listed(result_df, label_column)


def test_daily_load_rejects_uninitialized_warehouse(run, two_orders, tmp_path):
    with pytest.raises(SystemExit, match="has had no initial load"):
        run(f"daily-load --sources {two_orders} --warehouse {tmp_path}/typo")
    assert not (tmp_path / "typo").exists()


def test_check_command_validates_source_primary_keys(run, two_orders):
    assert "|src_orders|2|0|0|0|true|" in run(
        f"check primary_keys --sources {two_orders}"
    )


def test_stream_and_land_commands(spark, run, two_orders, warehouse, tmp_path):
    Inbox(spark, f"{tmp_path}/inbox").deliver(
        ORDERS, Sources.from_folder(spark, two_orders)[ORDERS]
    )
    path_args = f"--inbox {tmp_path}/inbox --warehouse {warehouse.root}"
    run(
        f"stream customer_activity {path_args} --sources {two_orders} --date 2024-03-16"
    )
    assert "|C1|FirmC1|2|2024-03-15|Active|" in run(
        f"show live/customer_activity --warehouse {warehouse.root}"
    )
    run(f"land orders --inbox {tmp_path}/inbox --warehouse {tmp_path}/landed")
    assert "|bronze|orders|2|2|" in run(f"audit counts --warehouse {tmp_path}/landed")
