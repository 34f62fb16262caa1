"""Test the cleaning stages and the order in which they run, using synthetic dirty data."""

import pytest

from faretide.cleaning import RideCleaning, deduplicate_and_parse_rides
from faretide.errors import DataQualityError
from faretide.jobs.fact import FactTable
from faretide.plans.catalog import PLANS, expected_sql
from faretide.sources.tables import read_table
from tests import awkward_data
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    rows,
    make_staged_rides,
)


def test_medians_are_computed_before_invalid_rides_are_dropped(spark):
    raw_df = make_staged_rides(
        spark,
        {"distance_km": "2"},
        {"distance_km": "4"},
        {"distance_km": "9", "final_fare": ""},
        {"distance_km": "0"},
    )
    assert sorted(rows(RideCleaning(raw_df).clean, "ride_id", "distance_km")) == [
        ("R0", 2),
        ("R1", 4),
        ("R3", 4),
    ]


def test_computes_quartiles_after_deduplication_and_medians_after_outlier_removal(
    spark,
):
    duplicate_outliers = [{"ride_id": "far", "distance_km": "100"}] * 10
    raw_df = make_staged_rides(
        spark, *({"distance_km": km} for km in "1234"), *duplicate_outliers
    )
    assert (
        dict(rows(RideCleaning(raw_df).clean, "ride_id", "distance_km"))["far"] == 2.5
    )


def test_deduplication_keeps_lowest_sorting_raw_row_even_if_invalid(spark):
    raw_df = make_staged_rides(
        spark,
        {"ride_id": "twice", "final_fare": ""},
        {"ride_id": "twice"},
        {"ride_id": None},
        {},
    )
    assert rows(RideCleaning(raw_df, ["ride_id"]).clean, "ride_id") == [("R3",)]


@pytest.mark.parametrize(
    "columns",
    [[], ["driver_eta_min"], ["city", "distance_km", "rider_id"], ["payment_mode"]],
)
def test_cleaning_column_subset_matches_full_cleaning(spark, awkward_dir, columns):
    subset_df = RideCleaning(
        read_table(spark, awkward_dir, "stg_rides_raw").repartition(5), columns
    ).clean
    assert_same_rows(
        rows(subset_df), rows(FactTable(spark, awkward_dir).rides(), *subset_df.columns)
    )


def test_deduplicate_and_parse_shuffles_once_and_prunes_columns(spark, awkward_dir):
    parsed_df = deduplicate_and_parse_rides(
        read_table(spark, awkward_dir, "stg_rides_raw"), ["city"]
    )
    assert physical_plan(parsed_df).count("Exchange") == 1
    assert "ReadSchema: struct<ride_id:string,city:string>" in physical_plan(parsed_df)


def test_strict_cast_error_reports_invalid_value(spark, awkward_dir):
    with pytest.raises(DataQualityError, match="dsr='#ERR'"):
        PLANS["cast_strict_numbers"](spark, awkward_dir, strict=True)


def test_plan_falls_back_to_cleaning_staging_when_fact_table_is_missing(
    spark, tmp_path
):
    awkward_data.write_tables(tmp_path, seed=2)
    paths_before = set(tmp_path.iterdir())
    evidence = PLANS["zone_band_evidence"](spark, str(tmp_path))
    assert_matches_sql(evidence, expected_sql()["zone_band_evidence"], str(tmp_path))
    assert set(tmp_path.iterdir()) == paths_before
