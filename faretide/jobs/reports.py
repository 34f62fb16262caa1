"""Publish the standard reports and run the end-to-end study from a single stored fact table.

Each stage is labelled with a fingerprint of its inputs. A rerun skips stages that are up to date
and recomputes those whose inputs have changed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from faretide.analyses import caps, dashboard, revenue, riders, supply, surge, triggers
from faretide.analyses.tallies import GroupingKeys, aggregate_grouping_sets
from faretide.concurrency import memoize, run_concurrently
from faretide.functions.arithmetic import cast_decimals_to_double
from faretide.jobs.audits import RAW_PROFILE, publish_raw_profile
from faretide.jobs.fact import FactTable
from faretide.operators.joins import join_null_safe
from faretide.operators.profiling import validate_primary_key
from faretide.slicers import ALL_RIDES, Slice
from faretide.sources.scratch import materialize, scratch_scope
from faretide.sources.store import CommitStore
from faretide.sources.tables import Folders, fingerprint, read_table


@dataclass(frozen=True)
class Report:
    """An analysis of rides and any extra input `tables`. If `keys` is set, it can run on rides pre-aggregated by them."""

    analysis: Callable[..., DataFrame]
    keys: GroupingKeys = ()
    tables: Sequence[str] = ()

    def run(self, rides: DataFrame, data_dir: Folders) -> DataFrame:
        """Run the analysis on `rides`, such as a slice of the fact table."""
        return self.analysis(
            rides,
            *(read_table(rides.sparkSession, data_dir, table) for table in self.tables),
        )


def _wrap_panel_analysis(
    analysis: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    return lambda rides, snapshots, *args: analysis(
        supply.zone_hour_panel(rides, snapshots), *args
    )


_TIME_KEYS = ("zone_type", "hour_of_day", "day_type")
_OUTCOME_KEYS = ("zone_type", "surge_multiplier", "ride_status")
_SUPPLY = "driver_supply_snapshot"
_ZONES = "zones_dim"

REPORTS: Mapping[str, Report] = {
    "surge_by_zone_type": Report(surge.surge_by_zone_type, _OUTCOME_KEYS),
    "supply_response": Report(supply.supply_response, tables=[_SUPPLY]),
    "churn_risk_riders": Report(riders.churn_risk_riders),
    "churn_risk_share": Report(riders.churn_risk_share),
    "ride_surge_deviation": Report(surge.ride_surge_deviation, _OUTCOME_KEYS),
    "surge_by_hour": Report(surge.surge_by_hour, _TIME_KEYS),
    "dsr_by_day_type": Report(surge.dsr_by_day_type, _TIME_KEYS),
    "surge_by_city": Report(surge.surge_by_city, ("city",)),
    "cancel_rate_by_band": Report(revenue.cancel_rate_by_band, _OUTCOME_KEYS),
    "revenue_lift": Report(revenue.revenue_lift, _OUTCOME_KEYS),
    "cancel_reasons": Report(revenue.cancel_reasons, ("ride_status", "cancel_reason")),
    "zone_scorecard": Report(revenue.zone_scorecard, _OUTCOME_KEYS),
    "current_surge": Report(surge.current_surge, _OUTCOME_KEYS),
    "zone_band_evidence": Report(revenue.zone_band_evidence, _OUTCOME_KEYS),
}
DASHBOARD_MEASURES: Mapping[str, Report] = {
    "headline_kpis": Report(dashboard.headline_kpis),
    "sliced_kpis": Report(dashboard.sliced_kpis),
    "rider_wait_time": Report(dashboard.rider_wait_time),
    "surge_heatmap": Report(surge.surge_heatmap),
    "peak_surge_hours": Report(surge.peak_surge_hours),
    "zone_comparison": Report(surge.zone_comparison, tables=[_ZONES]),
    "context_uplift": Report(triggers.context_uplift),
    "band_tradeoff": Report(revenue.band_tradeoff),
    "ride_outcome_funnel": Report(revenue.ride_outcome_funnel),
    "supply_demand_hourly": Report(
        _wrap_panel_analysis(supply.supply_demand_hourly), tables=[_SUPPLY]
    ),
    "supply_elasticity": Report(
        _wrap_panel_analysis(supply.supply_elasticity), tables=[_SUPPLY]
    ),
    "supply_demand_correlation": Report(
        _wrap_panel_analysis(supply.supply_demand_correlation), tables=[_SUPPLY, _ZONES]
    ),
    "loyalty_shield_cohort": Report(riders.loyalty_shield_cohort),
    "surge_vs_cap": Report(caps.surge_vs_cap),
    "recommend_caps": Report(caps.recommend_caps),
    "cap_revenue_impact": Report(caps.cap_revenue_impact),
}


def _fingerprint_inputs(*inputs: str) -> str:
    return hashlib.sha256(" ".join(inputs).encode()).hexdigest()[:16]


def _report_store(spark: SparkSession, warehouse: str, name: str) -> CommitStore:
    return CommitStore(spark, f"{warehouse}/reports/{name}")


def _publish_if_stale(
    store: CommitStore, label: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    return (
        store.latest().read("rows")
        if store.is_at(label)
        else store.replace(cast_decimals_to_double(build_fn()), label)
    )


def read_report(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read the latest published version of a report."""
    return _report_store(spark, warehouse, name).latest().read("rows")


def publish_reports(
    spark: SparkSession,
    data_dir: Folders,
    warehouse: str,
    names: Sequence[str] = tuple(REPORTS),
    only: Slice = ALL_RIDES,
    merged: bool = False,
) -> dict[str, DataFrame]:
    """Write the named reports (all by default) under `reports/` and return the stored results.

    Reports cover the clean rides in the slice `only`. If `merged` is true, they also reflect merged
    updates. The fact table is refreshed first if the staging data has changed.
    """
    if unknown := sorted(set(names) - set(REPORTS)):
        raise ValueError(f"no such report: {', '.join(unknown)}")
    fact = FactTable(spark, warehouse)
    fact.refresh(data_dir)
    version = fact.store.latest() if merged else fact.latest_build()
    rides = fact.rides(only) if merged else fact.built_rides(only)
    get_aggregates = memoize(
        lambda: aggregate_grouping_sets(
            rides, [REPORTS[name].keys for name in names if REPORTS[name].keys]
        )
    )
    get_rider_cancels = memoize(
        lambda: materialize(riders.surge_cancels_by_rider(rides))
    )

    def build_report(report: Report) -> DataFrame:
        if report.analysis is surge.ride_surge_deviation:
            return report.analysis(rides, sums=get_aggregates()[report.keys])
        if report.analysis in (riders.churn_risk_riders, riders.churn_risk_share):
            return report.analysis(get_rider_cancels())
        return report.run(
            get_aggregates()[report.keys] if report.keys else rides, data_dir
        )

    def publish(name: str) -> DataFrame:
        table_fingerprints = (
            fingerprint(spark, data_dir, table) for table in REPORTS[name].tables
        )
        label = _fingerprint_inputs(
            version.name, repr((only, merged)), *table_fingerprints
        )
        return _publish_if_stale(
            _report_store(spark, warehouse, name),
            label,
            partial(build_report, REPORTS[name]),
        )

    unique_names = list(dict.fromkeys(names))
    with scratch_scope():
        return dict(
            zip(
                unique_names,
                run_concurrently(
                    spark, *(partial(publish, name) for name in unique_names)
                ),
            )
        )


def compare_slices(
    fact: FactTable, snapshots: DataFrame, slices: Mapping[str, Slice]
) -> DataFrame:
    """Return key metrics per named slice and zone type, from a single build of the clean rides."""

    def summarize_slice(name: str) -> DataFrame:
        rides = fact.built_rides(slices[name])
        aggregates = aggregate_grouping_sets(rides, [_OUTCOME_KEYS])[_OUTCOME_KEYS]
        metric_dfs = [
            surge.surge_by_zone_type(aggregates).select(
                "zone_type", "total_rides", "avg_surge"
            ),
            revenue.zone_scorecard(aggregates).select("zone_type", "cancel_rate_pct"),
            revenue.revenue_lift(aggregates).select("zone_type", "pct_lift"),
            supply.supply_response(rides, snapshots).select(
                "zone_type", "avg_drivers_online"
            ),
        ]
        joined = reduce(
            lambda left, right: join_null_safe(left, right, ["zone_type"]), metric_dfs
        )
        at_risk_count = riders.churn_risk_share(rides).select("at_risk_riders").scalar()
        return materialize(
            joined.select(
                lit(name).alias("slice_name"),
                "*",
                at_risk_count.alias("at_risk_riders"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            fact.spark, *(partial(summarize_slice, name) for name in slices)
        ),
    )


def row_counts(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per `report` with its `row_count`."""
    counts = (df.select(lit(name), count("*")) for name, df in reports.items())
    return reduce(DataFrame.union, counts).toDF("report", "row_count")


def run_study(spark: SparkSession, data_dir: Folders, warehouse: str) -> DataFrame:
    """Run the pipeline on the three raw sources and return each zone type's recommended cap and supporting metrics.

    The stages are: validate the sources, profile the staging data, build the fact table, publish the
    cap-related reports, and join them into `reports/recommendations`.
    """
    raw_rides, zones, _ = (
        read_table(spark, data_dir, t)
        for t in ("stg_rides_raw", "zones_dim", "driver_supply_snapshot")
    )
    validate_primary_key(zones, ["zone_id"])

    def profile_staging() -> None:
        staging_fingerprint = fingerprint(spark, data_dir, "stg_rides_raw")
        if not CommitStore(spark, f"{warehouse}/{RAW_PROFILE}").is_at(
            staging_fingerprint
        ):
            publish_raw_profile(raw_rides, warehouse, label=staging_fingerprint)

    names = ["zone_band_evidence", "zone_scorecard", "revenue_lift", "supply_response"]
    _, reports = run_concurrently(
        spark,
        profile_staging,
        partial(publish_reports, spark, data_dir, warehouse, names),
    )
    evidence, scorecard, lift, response = reports.values()
    versions = [_report_store(spark, warehouse, name).latest().name for name in names]
    return _publish_if_stale(
        _report_store(spark, warehouse, "recommendations"),
        _fingerprint_inputs(*versions, fingerprint(spark, data_dir, "zones_dim")),
        lambda: caps.recommendation_table(
            evidence=evidence,
            scorecard=scorecard,
            lift=lift,
            supply_response=response,
            zones=zones,
        ),
    )
