"""Test the command-line interface."""

from pathlib import Path

import pytest

from stayspark.catalog import get_all_jobs
from stayspark.cli import main
from stayspark.model import core, raw
from tests.comparison import sample_data_dir
from tests.rows import write_data_dir


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    entries = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in entries] == list(get_all_jobs())
    assert all(len(words) > 3 for words in entries)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"| `{name}`" not in readme] == []


def test_run_writes_report_to_output_path(spark, tmp_path):
    output = str(tmp_path / "report")
    main(
        [
            "run",
            "monthly_revenue_occupancy",
            "--data",
            sample_data_dir("sf0.001"),
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).count() == 36


def test_published_tables_can_be_compacted_and_queried(spark, root, capsys):
    main(
        [
            "run",
            "quality_report",
            "--data",
            sample_data_dir("sf0.001"),
            "--warehouse",
            root,
        ]
    )
    main(["compact", "audit.quality_report", "--warehouse", root])
    main(
        ["sql", "SELECT count(*) || ' checks' FROM quality_report", "--warehouse", root]
    )
    assert "3 checks" in capsys.readouterr().out


def test_reports_and_views_reflect_latest_load(spark, root, tmp_path, capsys):
    tables = {
        table: [{}] for table in (core.HOTELS, core.ROOMS, core.GUESTS, raw.BOOKINGS)
    }
    path_args = [
        "--data",
        write_data_dir(tmp_path / "data", tables),
        "--warehouse",
        root,
    ]
    main(["run", "daily_property_performance", *path_args])
    main(["run", "load_bookings", *path_args])
    query = "SELECT sum(gross_room_revenue) FROM daily_property_performance"
    commands = (
        ["run", "portfolio_kpis"],
        ["run", "executive_snapshot", *path_args],
        ["sql", query],
    )
    for command in commands:
        capsys.readouterr()
        main([*command, "--warehouse", root])
        assert "|100.00" in capsys.readouterr().out


def test_data_dir_views_include_generated_columns(spark, capsys):
    query = "SELECT every(room_revenue_amount = stay_nights * agreed_nightly_rate) FROM bookings"
    main(["sql", query, "--data", sample_data_dir("sf0.001")])
    assert "|true" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "no_such_job", "--data", "unused"],
        ["run", "portfolio_kpis", "--data", "unused"],
        ["sql", "SELECT 1"],
    ],
    ids=["unknown job", "no warehouse to read", "no warehouse to query"],
)
def test_exits_on_invalid_arguments(spark, root, arguments):
    with pytest.raises(SystemExit):
        main([*arguments, "--warehouse", root])
