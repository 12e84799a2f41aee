"""End-to-end CLI tests, from API payloads to reports."""

from __future__ import annotations

import pytest

from tests.support import (
    connect_duckdb,
    collect_rows,
    sample_data_dir,
    collect_sorted_rows,
)
from tickmart import cli
from tickmart.jobs.indicators import DAILY_INDICATORS
from tickmart.plans import queries
from tickmart.schema import DIM_COMPANY, DIM_DATE, FACT_DAILY_STOCK, PRICE_FEED
from tickmart.sources.dataset import read_table
from tickmart.streaming.prices import FEED_HEALTH


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args], spark)


def test_extract_load_report_and_delete(run, warehouse, tmp_path, capsys):
    data_dir = sample_data_dir("sf0.001")
    universe_path = tmp_path / "universe.csv"
    feeds_dir = tmp_path / "feeds"
    symbols = connect_duckdb(data_dir).sql(
        'SELECT symbol AS "Symbol", market_cap AS "Market Cap" FROM ticker_universe'
    )
    symbols.df().to_csv(universe_path, index=False)
    payloads_path = f"{data_dir}/api_payloads.parquet"
    assert (
        run(
            "extract",
            "--payloads",
            payloads_path,
            "--universe",
            universe_path,
            "--feeds",
            feeds_dir,
            "-n",
            5,
            "-d",
            3,
        )
        == 0
    )
    assert (
        run(
            "etl",
            "-w",
            warehouse.root,
            "--feeds",
            feeds_dir,
            "--load-date",
            "2027-01-04",
            "--years",
            2025,
            2027,
        )
        == 0
    )
    assert "total_market_cap_t" in capsys.readouterr().out
    reopened = warehouse.reopen()
    assert reopened.read(DIM_DATE).count() == 3 * 365
    assert 0 < reopened.read(DIM_COMPANY).count() <= 5
    ticker = (
        reopened.read(DIM_COMPANY)
        .join(reopened.read(FACT_DAILY_STOCK), "company_key")
        .first()
        .ticker
    )
    options = ["--ticker", ticker, "--limit", 1, "--follow-versions"]
    assert run("report", "recent_prices", "-w", warehouse.root, *options) == 0
    assert capsys.readouterr().out.count(ticker) == 1
    assert run("change", "-w", warehouse.root, "--feeds", feeds_dir) == 0
    assert run("maintain", "retry", "-w", warehouse.root) == 0
    assert run("correct", "-w", warehouse.root, "--feeds", feeds_dir) == 0
    assert run("etl", "-w", warehouse.root, "--delete") == 0
    assert warehouse.reopen().read(FACT_DAILY_STOCK).isEmpty()


def test_commands_run_on_warehouse_attached_to_existing_data(
    spark, run, warehouse, tmp_path
):
    data_dir = sample_data_dir("sf0.001")
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "out")
    assert run("create", "-w", warehouse.root, "--attach", data_dir) == 0
    assert (
        run("query", "max_drawdown", "--data", warehouse.root, "--out", output_dir) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == collect_sorted_rows(
        queries.max_drawdown(spark, data_dir)
    )
    lines_df = read_table(spark, data_dir, PRICE_FEED.landing)
    lines_df.write.parquet(landing_dir)
    assert (
        run("stream", "feed_health", "-w", warehouse.root, "--landing", landing_dir)
        == 0
    )
    assert (
        run(
            "change",
            "-w",
            warehouse.root,
            "--changes",
            f"{data_dir}/company_changes.parquet",
        )
        == 0
    )
    assert run("maintain", "indicators", "-w", warehouse.root) == 0
    reopened = warehouse.reopen()
    assert collect_rows(reopened.read(FEED_HEALTH), "sum(lines)") == [
        (lines_df.count(),)
    ]
    assert (
        reopened.read(DIM_COMPANY).count()
        > read_table(spark, data_dir, DIM_COMPANY).count()
    )
    assert not reopened.read(DAILY_INDICATORS.values).isEmpty()


def test_user_errors_log_message_and_return_nonzero_exit_code(
    run, warehouse, tmp_path, caplog
):
    assert run("report", "sector_list", "-w", warehouse.root) == 1
    assert run("etl", "-w", warehouse.root, "--feeds", tmp_path) == 1
    assert run("report", "sector_list", "-w", warehouse.root, "--ticker", "A") == 1
    assert run("publish", "-w", warehouse.root) == 1
    assert run("query", "refetch_list", "--data", warehouse.root) == 1
    for message in (
        "no warehouse",
        "no file",
        "no option --ticker",
        "jdbc.url",
        "no table api_payloads",
    ):
        assert message in caplog.text
