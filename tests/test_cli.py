"""Test the command-line interface."""

import pytest

from crestline import cli
from tests.compare import collect_sorted_tuples


@pytest.fixture(autouse=True)
def the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "--save-to" in capsys.readouterr().out


def test_passes_options_to_job_and_rules(spark, awkward_market, tmp_path):
    args = [
        "update-weekly-list",
        f"--snapshots={awkward_market}/company_snapshots.parquet",
    ]
    args += [f"--output={tmp_path}/tables", f"--save-to={tmp_path}/result"]
    assert cli.main([*args, "--size=3", "--through=2023-01-20"]) == 0
    saved_rows = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/result"), "updatedat"
    )
    assert [day.isoformat() for (day,) in saved_rows] == ["2023-01-14"] * 3


def test_rejects_missing_path_argument(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["export-feed", "--members=list.csv", "--output=tables"])
    assert "--pages" in capsys.readouterr().err


def test_failed_data_tests_return_nonzero_exit_code(awkward_market, tmp_path):
    args = ["run-data-tests", f"--snapshots={awkward_market}/company_snapshots.parquet"]
    args += [f"--entries={awkward_market}/list_entries.parquet", f"--output={tmp_path}"]
    assert cli.main(args) == 1


def test_query_prints_results(awkward_market, capsys):
    assert (
        cli.main(["query", "--name=rebalance_calendar", f"--data-dir={awkward_market}"])
        == 0
    )
    assert "trading_days" in capsys.readouterr().out
