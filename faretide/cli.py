"""Surge-pricing analytics on Spark: run a named query, or a job that keeps a warehouse folder."""

from __future__ import annotations

import argparse
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faretide.analyses import caps
from faretide.cleaning import BUSINESS_LIMITS
from faretide.errors import FaretideError
from faretide.jobs import audits, handoff, imports, policies, reports
from faretide.jobs.fact import FactTable
from faretide.jobs.totals import DailyTotals
from faretide.models import (
    cancellation,
    churn,
    demand,
    outlook,
    prepositioning,
    surge_context,
)
from faretide.plans.catalog import PLANS
from faretide.slicers import Slice
from faretide.sources.files import SharedPath
from faretide.sources.tables import read_table, stream_table
from faretide.streaming import jobs as streaming_jobs
from faretide.streaming.live import LiveFolder

_ANALYSES = {**reports.REPORTS, **reports.DASHBOARD_MEASURES}
_CAP_ANALYSES = {
    analysis.__name__: analysis
    for analysis in (caps.surge_vs_cap, caps.cap_revenue_impact)
}
_RIDE_MODELS = {
    "cancellation": cancellation,
    "surge_context": surge_context,
    "rider_churn": churn,
}
_STREAMS = {job.__name__: job for job in streaming_jobs.JOB_INPUTS}

# A command gives back a table or a few figures to show.
CommandResult = DataFrame | dict


def _get_fact_table(spark: SparkSession, args: Namespace) -> FactTable:
    return FactTable(
        spark, args.warehouse, BUSINESS_LIMITS if args.fixed_limits else None
    )


def _slice_from_args(args: Namespace) -> Slice:
    return Slice(args.first_date, args.last_date, args.cities, args.zone_types)


def _read_selected_rides(spark: SparkSession, args: Namespace) -> DataFrame:
    fact = _get_fact_table(spark, args)
    fact.refresh(args.inputs)
    return (
        fact.rides(_slice_from_args(args))
        if args.merged
        else fact.built_rides(_slice_from_args(args))
    )


def _read_current_rides(spark: SparkSession, args: Namespace) -> DataFrame:
    fact = FactTable(spark, args.warehouse)
    fact.latest_build()
    fact.refresh(args.inputs)
    return fact.rides()


def _query(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a named query, and show its first rows or write all of them."""
    result = PLANS[args.name](spark, args.data)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return {"written": args.output}


def _import(spark: SparkSession, args: Namespace) -> CommandResult:
    """Import the new CSV files of a folder or of a whole delivery, or replace the zone dimension."""
    if args.feed == "delivery":
        return imports.import_delivery(spark, args.source, args.warehouse)
    if args.feed == "zones":
        return imports.load_zones(spark, args.source, args.warehouse)
    job = imports.FileImport(spark, args.warehouse, imports.FEEDS[args.feed])
    job.import_folder(args.source, quoted_line_breaks=args.quoted_line_breaks)
    return job.ledger().orderBy(["bad_records", "file_name"], ascending=[False, True])


def _audit(spark: SparkSession, args: Namespace) -> CommandResult:
    """Store the profile of staging and the rows that cleaning discards."""
    raw = read_table(spark, args.inputs, "stg_rides_raw")
    audits.publish_rejected_rides(raw, args.warehouse)
    return audits.publish_raw_profile(raw, args.warehouse)


def _build(spark: SparkSession, args: Namespace) -> CommandResult:
    """Clean staging into the fact table, replacing an earlier build but keeping merged updates."""
    fact = _get_fact_table(spark, args)
    fact.build_from(
        args.inputs, strict=args.strict, cluster_by_time=args.cluster_by_time
    )
    return fact.report()


def _merge(spark: SparkSession, args: Namespace) -> CommandResult:
    """Merge the new files of the update feed into the fact table, and restate the daily totals."""
    totals = DailyTotals(spark, args.warehouse)
    totals.restate()
    totals.fact.merge_from(args.inputs)
    if args.compact:
        totals.fact.compact()
    return totals.restate()


def _publish(spark: SparkSession, args: Namespace) -> CommandResult:
    """Store the standard reports that are missing or out of date."""
    stored = reports.publish_reports(
        spark,
        args.inputs,
        args.warehouse,
        args.only,
        _slice_from_args(args),
        args.merged,
    )
    return reports.row_counts(stored)


def _report(spark: SparkSession, args: Namespace) -> CommandResult:
    """Show a standard report or a dashboard measure for a slice of the fact table."""
    return _ANALYSES[args.name].run(_read_selected_rides(spark, args), args.inputs)


def _caps(spark: SparkSession, args: Namespace) -> CommandResult:
    """Reprice the rides under each policy of a caps table; without one, derive and store the policies first."""
    table = spark.read.parquet(args.table) if args.table else None
    return policies.compare_policies(
        _read_selected_rides(spark, args), args.warehouse, table
    )


def _policy(spark: SparkSession, args: Namespace) -> CommandResult:
    """Show an analysis of caps under one policy of a caps table."""
    chosen = caps.policy(spark.read.parquet(args.table), args.policy)
    return _CAP_ANALYSES[args.name](_read_selected_rides(spark, args), chosen)


def _study(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run the whole study, from the raw sources to each zone type's cap."""
    return reports.run_study(spark, args.inputs, args.warehouse)


def _export(spark: SparkSession, args: Namespace) -> CommandResult:
    """Export the fact table as CSV files by day."""
    return handoff.export_rides_csv(_read_current_rides(spark, args), args.warehouse)


def _dashboard(spark: SparkSession, args: Namespace) -> CommandResult:
    """Refresh the dashboard's star model from the fact table."""
    rides = _read_current_rides(spark, args)
    return handoff.refresh_dashboard_model(
        rides, read_table(spark, args.inputs, "zones_dim"), args.warehouse
    )


def _panel(spark: SparkSession, args: Namespace) -> CommandResult:
    """Store supply, demand and surge by zone and hour."""
    supply = read_table(spark, args.inputs, "driver_supply_snapshot")
    return handoff.publish_zone_hour_panel(
        _read_current_rides(spark, args), supply, args.warehouse
    )


def _train(spark: SparkSession, args: Namespace) -> CommandResult:
    """Fit a model on the rides before a date, score the rest, and show its quality."""
    rides = _read_current_rides(spark, args)
    if args.model in _RIDE_MODELS:
        return (
            _RIDE_MODELS[args.model]
            .train_and_score(rides, args.cutoff, args.warehouse)
            .quality
        )
    zones = read_table(spark, args.inputs, "zones_dim")
    return demand.train_and_forecast(rides, zones, args.cutoff, args.warehouse).quality


def _outlook(spark: SparkSession, args: Namespace) -> CommandResult:
    """Store a week's hour-ahead outlook for every zone, and show its quality."""
    return outlook.publish_outlook(
        rides=_read_current_rides(spark, args),
        supply=read_table(spark, args.inputs, "driver_supply_snapshot"),
        zones=read_table(spark, args.inputs, "zones_dim"),
        forecasts=read_table(spark, args.inputs, "weather_forecasts"),
        calendar=read_table(spark, args.inputs, "event_calendar"),
        start=args.start,
        warehouse=args.warehouse,
    ).quality


def _preposition(spark: SparkSession, args: Namespace) -> CommandResult:
    """Plan moves of idle drivers ahead of rain, events and rush hours."""
    return prepositioning.plan_moves(
        rides=_read_current_rides(spark, args),
        supply=read_table(spark, args.inputs, "driver_supply_snapshot"),
        zones=read_table(spark, args.inputs, "zones_dim"),
        weather=read_table(spark, args.inputs, "weather_reports"),
        calendar=read_table(spark, args.inputs, "event_calendar"),
        start=args.start,
        warehouse=args.warehouse,
    )


def _stream(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a streaming job from where it last stopped."""
    job = _STREAMS[args.job]
    streams = [
        stream_table(spark, args.inputs, table)
        for table in streaming_jobs.JOB_INPUTS[job]
    ]
    return job(LiveFolder(spark, args.warehouse, args.interval), *streams).wait()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="faretide", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def add(
        run: Callable[[SparkSession, Namespace], CommandResult],
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: 20)",
        )
        return command

    def add_job(
        run: Callable[[SparkSession, Namespace], CommandResult],
    ) -> argparse.ArgumentParser:
        command = add(run)
        command.add_argument(
            "--warehouse", required=True, help="the folder that the job publishes to"
        )
        command.add_argument(
            "--data",
            help="a folder of input tables, read together with the imported ones",
        )
        return command

    def add_sliced_job(
        run: Callable[[SparkSession, Namespace], CommandResult],
    ) -> argparse.ArgumentParser:
        command = add_job(run)
        command.add_argument(
            "--from", dest="first_date", type=date.fromisoformat, metavar="YYYY-MM-DD"
        )
        command.add_argument(
            "--to", dest="last_date", type=date.fromisoformat, metavar="YYYY-MM-DD"
        )
        command.add_argument("--cities", nargs="+")
        command.add_argument("--zone-types", nargs="+")
        command.add_argument(
            "--merged",
            action="store_true",
            help="use the rides as updates have corrected them",
        )
        return command

    query = add(_query)
    query.add_argument("name", choices=PLANS, metavar="NAME")
    query.add_argument("--data", required=True, help="the folder of the input tables")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")

    delivery = add_job(_import)
    delivery.add_argument("feed", choices=[*imports.FEEDS, "delivery"])
    delivery.add_argument(
        "--quoted-line-breaks",
        action="store_true",
        help="let a record span several lines",
    )
    delivery.add_argument("source", help="the folder of the delivered files")
    add_job(_audit)
    build = add_job(_build)
    build.add_argument(
        "--strict",
        action="store_true",
        help="fail on junk in unguarded numbers or impossible dates",
    )
    build.add_argument(
        "--cluster-by-time", action="store_true", help="sort each date by request time"
    )
    add_job(_merge).add_argument(
        "--compact", action="store_true", help="rewrite the dates that have changed"
    )
    add_sliced_job(_publish).add_argument(
        "--only", nargs="+", choices=reports.REPORTS, default=list(reports.REPORTS)
    )
    report, compare, policy = map(add_sliced_job, (_report, _caps, _policy))
    report.add_argument("name", choices=_ANALYSES, metavar="NAME")
    compare.add_argument(
        "--table", help="Parquet with the columns policy, zone_type and cap_low"
    )
    policy.add_argument("policy")
    policy.add_argument("name", choices=_CAP_ANALYSES)
    policy.add_argument(
        "--table",
        required=True,
        help="Parquet with the columns policy, zone_type and cap_low",
    )
    for command in (build, report, compare, policy):
        command.add_argument(
            "--fixed-limits",
            action="store_true",
            help="use the business limits in place of fences",
        )
    add_job(_study)
    add_job(_export)
    add_job(_dashboard)
    add_job(_panel)
    train = add_job(_train)
    train.add_argument("model", choices=[*_RIDE_MODELS, "demand_forecast"])
    train.add_argument(
        "--cutoff", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    for weekly in (_outlook, _preposition):
        add_job(weekly).add_argument(
            "--start", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
        )
    stream = add_job(_stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--interval",
        help="keep running with a batch every, say, '1 minute' (default: catch up, end)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in PLANS.items():
            print(f"{name:30}{plan.__doc__}")
        return 0

    spark = SparkSession.builder.appName("faretide").getOrCreate()
    folders = filter(None, [args.data, vars(args).get("warehouse")])
    args.inputs = [SharedPath(spark, folder).qualified() for folder in folders]
    try:
        outcome = args.run(spark, args)
    except FaretideError as error:
        print(f"faretide: {error}", file=sys.stderr)
        return 1
    if isinstance(outcome, dict):
        print(json.dumps(outcome, indent=2))
    else:
        outcome.show(args.show, truncate=False)
    return 0
