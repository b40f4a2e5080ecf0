"""Tests for the CLI, covering scheduled jobs and ad hoc analyst commands."""

import inspect
from pathlib import Path

import pytest

from tallyhouse import commands
from tallyhouse.cli import main
from tallyhouse.tables import F_SALES, STAGING
from tests.support import (
    NEW_HEADER,
    make_fact,
    make_feed_line,
    make_order_line,
    rows_of,
    write_inputs,
)


@pytest.fixture
def run(warehouse):
    def run_command(command: str, *options: object) -> int:
        return main([command, "--warehouse", str(warehouse.root), *map(str, options)])

    return run_command


def write_landing_file(landing_dir: Path, day: str, *lines: str) -> None:
    partition_dir = landing_dir / f"increment_date={day}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "orders.csv").write_text(
        "\n".join([NEW_HEADER, *lines]), encoding="utf-8"
    )


def test_bootstrap_and_warehouse_commands_end_to_end(
    spark, run, warehouse, tmp_path, capsys
):
    data_dir = write_inputs(
        tmp_path / "inputs",
        user_order_log=[make_order_line("a")],
        user_order_log_inc=[make_feed_line(1, 2, "b")],
        f_sales=[make_fact(20210301, 1)],
    )
    steps = [
        ("bootstrap", "--inputs", data_dir),
        ("write-history", "--inputs", data_dir),
        ("daily", "--inputs", data_dir, "--run-id", "first", "--hold-back-unusual"),
        ("repair-facts",),
        ("refresh-mart",),
        ("release",),
        ("withdraw", "--days", "2021-03-05", "2021-03-06"),
        ("export-star", "--target", tmp_path / "published", "--month", "2021-03-01"),
        ("stream", "--job", "daily-revenue", "--inputs", data_dir),
        ("compact", "--force"),
        (
            "report",
            "--name",
            "revenue.top_items_per_city",
            "--output",
            tmp_path / "top",
        ),
    ]
    assert [run(*step) for step in steps] == [0] * len(steps)

    assert warehouse.read(F_SALES).count() == warehouse.read(STAGING).count() == 2
    top_items_df = spark.read.parquet(str(tmp_path / "top"))
    assert rows_of(top_items_df, "item_name", "total_revenue") == [("Kettle", 20)]
    capsys.readouterr()
    assert run("unused-folders") == 0
    unused_dirs = capsys.readouterr().out.split()
    snapshot = warehouse.snapshot()
    referenced_dirs = {
        folder for table in snapshot.tables() for folder in snapshot.folders(table)
    }
    assert unused_dirs and not referenced_dirs.intersection(unused_dirs)


def test_feed_report_requires_inputs_option(run, capsys):
    assert run("report", "--name", "feed.delivery_audit") == 1
    assert "--inputs" in capsys.readouterr().err


def test_unknown_table_is_reported_without_traceback(run, capsys):
    assert run("sql", "--query", "SELECT * FROM mart.f_sails") == 1
    assert "f_sails" in capsys.readouterr().err


def test_required_report_parameters_are_known_tables():
    for name, report in commands.REPORTS.items():
        parameters = inspect.signature(report).parameters.values()
        required = {param.name for param in parameters if param.default is param.empty}
        assert required <= {*commands.REPORT_TABLES, "increments"}, name


@pytest.mark.parametrize("command", commands.COMMANDS)
def test_command_help_includes_docstring(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__ in " ".join(capsys.readouterr().out.split())
