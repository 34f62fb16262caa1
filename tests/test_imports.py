"""Tests for importing directories of CSV files. All file contents, valid and malformed, are synthetic."""

from itertools import groupby
from operator import itemgetter

import pytest

from faretide.errors import DataQualityError, StorageError
from faretide.jobs.imports import (
    RIDE_FEED,
    SUPPLY_FEED,
    FileImport,
    import_delivery,
    load_zones,
)
from faretide.plans.catalog import expected_sql
from faretide.sources.tables import read_table
from tests import awkward_data
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    failing_write,
    parse_datetime,
    rows,
)

SUPPLY_HEADER = "zone_id,snapshot_time,drivers_online,drivers_on_trip,drivers_idle\n"
ZONE_HEADER = "zone_id,zone_name,city,zone_type\r\n"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_ride_folder_import_matches_load_from_csv_lines_table(
    spark, inbox, warehouse, awkward_dir
):
    for name, lines in groupby(
        awkward_data.make_tables()["ride_csv_lines"], itemgetter("file_name")
    ):
        (inbox / name).write_bytes(
            "".join(line["line_text"] + "\n" for line in lines).encode()
        )
    importer = FileImport(spark, warehouse, RIDE_FEED)
    importer.import_folder(str(inbox))
    assert_matches_sql(importer.rows(), expected_sql()["load_raw_rides"], awkward_dir)


def test_files_are_imported_exactly_once_across_crash_and_later_deliveries(
    spark, inbox, warehouse, caplog
):
    importer = FileImport(spark, warehouse, SUPPLY_FEED)
    (inbox / "b.csv").write_text(
        SUPPLY_HEADER + "Z1,2025-03-09 02:30:00, 5,+3,-1\n" * 2
    )
    importer.import_folder(str(inbox))

    (inbox / "a.csv").write_text(SUPPLY_HEADER + '"",,,,')
    (inbox / "c.csv").write_text(SUPPLY_HEADER + "Z2,,1,1,0\nZ2,,1,1,many\nZ2,,1\n")
    (inbox / "d.csv").write_text(SUPPLY_HEADER)
    (inbox / "e.csv").touch()
    with failing_write("ledger"):
        importer.import_folder(str(inbox))
    assert importer.rows().count() == 2

    for _ in range(2):
        FileImport(spark, warehouse, SUPPLY_FEED).import_folder(
            str(inbox), files_per_batch=2
        )
    assert caplog.text.count("refused 1 supply files") == 1
    assert sorted(rows(importer.ledger().drop("source"))) == [
        ("a.csv", 1, 0, None, "loaded", 1),
        ("b.csv", 2, 0, None, "loaded", 2),
        ("c.csv", 3, 2, 3, "refused", 0),
        ("d.csv", 0, 0, None, "loaded", 0),
        ("e.csv", 0, 0, None, "empty", 0),
    ]
    assert sorted(rows(importer.quarantine())) == [
        ("supply", "c.csv", 3, "Z2,,1,1,many", "bad_drivers_idle"),
        ("supply", "c.csv", 4, "Z2,,1", "bad_fields_or_quotes"),
    ]
    assert_same_rows(
        rows(read_table(spark, warehouse, "driver_supply_snapshot")),
        [
            ("", None, None, None, None),
            *[("Z1", parse_datetime("2025-03-09 02:30"), 5, 3, -1)] * 2,
        ],
    )


@pytest.mark.parametrize(
    "bad_line", [",Nowhere,Alder,Business", "Z1,Again,Alder,Business"]
)
def test_zone_file_with_null_or_duplicate_key_leaves_dimension_unchanged(
    spark, inbox, warehouse, bad_line
):
    valid_csv = ZONE_HEADER + 'Z1," Gate ""A"",\nEast","",\r\n'
    (inbox / "zones.csv").write_bytes(valid_csv.encode())
    (inbox / "bad.csv").write_bytes((valid_csv + bad_line).encode())
    for _ in range(2):
        load_zones(spark, str(inbox / "zones.csv"), warehouse)
    with pytest.raises(DataQualityError):
        load_zones(spark, str(inbox / "bad.csv"), warehouse)
    assert rows(read_table(spark, warehouse, "zones_dim")) == [
        ("Z1", ' Gate "A",\nEast', "", None)
    ]


def test_load_zones_accepts_byte_order_mark(spark, inbox, warehouse):
    (inbox / "zones.csv").write_bytes(
        (ZONE_HEADER + "Z1,Café,Alder,Business").encode("utf-8-sig")
    )
    assert rows(load_zones(spark, str(inbox), warehouse)) == [
        ("Z1", "Café", "Alder", "Business")
    ]


@pytest.mark.parametrize(
    "content",
    [
        ZONE_HEADER + "Z1,Café,Alder",
        ZONE_HEADER + "Z1,Café,Alder,Business,extra",
        "city,zone_id,a,b\nAlder,Z1,,",
    ],
)
def test_load_zones_rejects_schema_mismatch(spark, inbox, warehouse, content):
    (inbox / "zones.csv").write_bytes(content.encode())
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_zones(spark, str(inbox), warehouse)
    with pytest.raises(StorageError):
        read_table(spark, warehouse, "zones_dim")


def test_import_delivery_preserves_quoted_newlines_and_reports_every_file(
    spark, inbox, warehouse
):
    def write_and_import(files):
        for name, content in files.items():
            (inbox / name).parent.mkdir(exist_ok=True)
            (inbox / name).write_bytes(content.encode())
        return rows(import_delivery(spark, str(inbox), warehouse))

    write_and_import(
        {
            "zones/2.csv": ZONE_HEADER + 'Z1,"a\r\n\n""b""",,',
            "rides/1.csv": "",
            "menus/1.csv": "soup",
        }
    )
    import_report = write_and_import(
        {
            "zones/1.csv": ZONE_HEADER + "Z1,old,,\r\nZ2,é,Alder,\r\n",
            "zones/3.csv": ZONE_HEADER + "Z2,,,\nZ2,,,\n",
            "zones/4.csv": ZONE_HEADER + "Z2,a\rb,,\n",
            "zones/5.csv": ZONE_HEADER + "Z2,,,\n\n",
        }
    )
    assert sorted(import_report) == [
        ("1.csv", "menus", "refused", 0, 0, 0, 0),
        ("1.csv", "rides", "empty", 0, 0, 0, 0),
        ("1.csv", "zones", "loaded", 1, 1, 8, 0),
        ("2.csv", "zones", "loaded", 1, 2, 9, 1),
        *((f"{number}.csv", "zones", "refused", 0, 0, 0, 0) for number in (3, 4, 5)),
    ]
    stored_zones = sorted(rows(read_table(spark, warehouse, "zones_dim")))
    assert stored_zones == [
        ("Z1", 'a\r\n\n"b"', None, None),
        ("Z2", "é", "Alder", None),
    ]
