"""Test the CLI end to end, from file ingestion to reporting, using synthetic input files."""

import json

import pytest

from faretide.cli import main
from faretide.plans.catalog import PLANS
from faretide.schemas import RIDE_COLUMNS
from faretide.sources.store import CommitStore
from tests.support import make_ride_records, rows

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query_in_one_line(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(PLANS) and all(
        line.endswith(".") for line in lines
    )


def test_import_build_and_query(spark, tmp_path, warehouse, capsys):
    records = make_ride_records(
        [
            {"surge_multiplier": "1.2"},
            {"surge_multiplier": "1.6"},
            {"surge_multiplier": "steep"},
        ]
    )
    lines = [
        ",".join(RIDE_COLUMNS),
        *(",".join(value or "" for value in record.values()) for record in records),
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "rides.csv").write_text("\n".join(lines))

    assert (
        main(["import", "rides", str(tmp_path / "inbox"), "--warehouse", warehouse])
        == 0
    )
    assert "loaded" in capsys.readouterr().out
    assert main(["build", "--strict", "--warehouse", warehouse]) == 0
    assert json.loads(capsys.readouterr().out)["stage_rows"]["clean"] == 2
    assert (
        main(
            [
                "query",
                "surge_by_city",
                "--data",
                warehouse,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == [("Alder", 1.4, 2)]
    for start_date, is_shown in [("2025-03-03", True), ("2025-03-04", False)]:
        assert (
            main(
                [
                    "report",
                    "surge_by_city",
                    "--from",
                    start_date,
                    "--warehouse",
                    warehouse,
                ]
            )
            == 0
        )
        assert ("Alder" in capsys.readouterr().out) == is_shown


@pytest.fixture(scope="module")
def built_warehouse(spark, awkward_dir, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("built"))
    assert main(["build", "--data", awkward_dir, "--warehouse", warehouse_dir]) == 0
    return warehouse_dir


@pytest.mark.parametrize(
    ("command", "publishes"),
    [
        ("audit", "rejected_rides"),
        ("merge --compact", "daily_zone_totals"),
        ("publish --only current_surge", "reports/current_surge"),
        ("export", "fact_export_history"),
        ("caps --merged --zone-types Airport", "surge_caps"),
        ("dashboard", "dashboard_model"),
        ("panel", "zone_hour_panel"),
        ("train surge_context --cutoff 2025-03-16", "models/surge_context"),
        ("stream feed_health", "live/feed_health"),
    ],
)
def test_job_publishes_output_table(
    spark, awkward_dir, built_warehouse, command, publishes
):
    assert (
        main([*command.split(), "--data", awkward_dir, "--warehouse", built_warehouse])
        == 0
    )
    assert CommitStore(spark, f"{built_warehouse}/{publishes}").commits()


def test_failed_precondition_prints_error_and_exits_nonzero(warehouse, capsys):
    assert main(["export", "--warehouse", warehouse]) == 1
    assert "has not been built" in capsys.readouterr().err
