"""End-to-end CLI tests, from argument parsing to output tables."""

import datetime
import shlex
import subprocess
import sys
import threading
from pathlib import Path

import pytest

from feedmill import cli
from feedmill.schemas import DELIVERY, QUOTE, RAW_TWEET, WINDOW_COUNT, wide_price_schema
from feedmill.sources.tables import read_table
from tests.awkward_tables import CSV_HEADER
from tests.helpers import (
    at,
    row_multiset,
    make_delivery,
    make_quote,
    read_rows,
    write_rows,
)

PROJECT_ROOT = Path(__file__).parents[1]


@pytest.fixture
def run(spark):
    return lambda command_line: cli.run_command(
        spark, cli.build_parser().parse_args(shlex.split(command_line))
    )


@pytest.mark.parametrize("command", [function.__name__ for function in cli.COMMANDS])
def test_every_command_has_help_and_is_listed_in_readme(capsys, command):
    name = command.replace("_", "-")
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([name, "--help"])
    assert f"usage: feedmill {name}" in capsys.readouterr().out
    assert f"`{name}`" in (PROJECT_ROOT / "README.md").read_text(encoding="utf-8")


def test_stream_uses_given_window_and_stop_condition(spark, run, tmp_path):
    rows = [make_delivery(i, 20 * i, 20 * i, {"source": "Web"}) for i in range(3)]
    write_rows(tmp_path / "topic" / "rows.parquet", rows, DELIVERY)
    run(
        f"count-sources --subscription {tmp_path}/topic --table {tmp_path}/counts"
        f" --dead-letters {tmp_path}/aside --checkpoint {tmp_path}/checkpoint"
        " --window-seconds 30 --until end-of-input --disorder-seconds any"
    )
    counts_df = read_table(spark, f"{tmp_path}/counts", WINDOW_COUNT)
    assert row_multiset(counts_df, "window_end", "tweet_count") == {
        (at(30), 2): 1,
        (at(60), 1): 1,
    }


def test_terminated_stream_stops_gracefully_and_resumes_from_checkpoint(
    spark, run, tmp_path
):
    write_rows(
        tmp_path / "topic" / "1.parquet", [make_delivery(1, 0, 0, {"id": 1})], DELIVERY
    )
    command_line = (
        f"export-tweets --subscription {tmp_path}/topic --table {tmp_path}/raw"
        f" --dead-letters {tmp_path}/aside --checkpoint {tmp_path}/checkpoint"
    )
    command = [
        sys.executable,
        "-m",
        "feedmill",
        "--local-cores",
        "1",
        *shlex.split(command_line),
    ]
    with subprocess.Popen(
        command, cwd=PROJECT_ROOT, stderr=subprocess.PIPE, text=True
    ) as process:
        kill_timer = threading.Timer(300, process.kill)
        kill_timer.start()
        has_written = any("appended 1 rows" in message for message in process.stderr)
        process.terminate()
        shutdown_log = process.stderr.read()
        kill_timer.cancel()
    assert has_written and "feedmill: stopped" in shutdown_log

    write_rows(
        tmp_path / "topic" / "2.parquet", [make_delivery(2, 0, 0, {"id": 2})], DELIVERY
    )
    run(f"{command_line} --until caught-up")
    assert row_multiset(read_table(spark, f"{tmp_path}/raw", RAW_TWEET), "id") == {
        (1,): 1,
        (2,): 1,
    }


def test_load_prices_accepts_tickers_and_dates(spark, run, tmp_path):
    rows = [make_quote(day, "B", datetime.date(2023, 3, day), 1.5) for day in (1, 2, 3)]
    write_rows(tmp_path / "quotes.parquet", rows, QUOTE)
    run(
        f"load-prices --quotes {tmp_path}/quotes.parquet --table {tmp_path}/prices"
        f" --staging-root {tmp_path}/staging --tickers A B --start 2023-03-02 --run-date 2023-03-03"
    )
    prices_df = read_table(spark, f"{tmp_path}/prices", wide_price_schema(("A", "B")))
    assert row_multiset(prices_df) == {(datetime.date(2023, 3, 2), None, 1.5): 1}


def test_report_reads_directories_and_saves_output(run, tmp_path):
    for bucket in ("the_demo_b", "the_demo_a"):
        (tmp_path / bucket).mkdir()
        (tmp_path / bucket / "stock_data.csv").write_text(CSV_HEADER)
    run(f"staging-buckets --pattern {tmp_path}/the_demo_* --save-as {tmp_path}/report")
    actual = {
        row["bucket_name"]: row["is_first"] for row in read_rows(tmp_path / "report")
    }
    assert actual == {"the_demo_a": True, "the_demo_b": False}


def test_report_filters_named_table_by_day(spark, run, tmp_path):
    rows = [
        {"id": 1, "created_at": at(time), "text": f"#at{time}"} for time in (0, 900)
    ]
    write_rows(tmp_path / "raw.parquet", rows, RAW_TWEET)
    run(f"compact-tweets --tweets {tmp_path}/raw.parquet --table lake.tweets")
    run(
        f"top-hashtags --tweets lake.tweets --days 2023-04-28 2023-04-30 --save-as {tmp_path}/top"
    )
    assert [row["hashtag"] for row in read_rows(tmp_path / "top")] == ["at900"]


def test_plan_runs_by_name_and_prints_rows(run, awkward_dir, capsys):
    run(f"run-plan --name staging_discovery --data-dir {awkward_dir}")
    assert "has_price_file" in capsys.readouterr().out


def test_missing_required_argument_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(["export-tweets", "--subscription", "topic"])
    assert "--table" in capsys.readouterr().err
