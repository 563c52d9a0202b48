"""Tests for the command-line interface."""

import pytest

from acreline import cli
from acreline.catalog import QUERIES
from tests.support.compare import values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_as_of_option_is_passed_to_query(spark, messy_dir, tmp_path):
    output_path = f"{tmp_path}/out"
    cli.main(
        [
            "run",
            "open_orders_by_month",
            "--data",
            messy_dir,
            "--as-of",
            "2022-03-15",
            "--output",
            output_path,
        ]
    )
    assert (
        values(spark.read.parquet(output_path), "month_end")[-1].isoformat()
        == "2022-02-28"
    )


def test_missing_table_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="cost_forecasts.parquet"):
        cli.main(["run", "price_book", "--data", str(tmp_path)])
