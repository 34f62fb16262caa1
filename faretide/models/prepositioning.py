"""Preposition idle drivers ahead of predicted demand, instead of reacting with surge pricing.

Each zone-hour uses only the data available `lead_minutes` in advance: the city's latest weather
report, the event calendar and the zone's latest supply snapshot. These and a model of open requests
determine each zone's target share of its city's drivers. Zones that expect rain, an event or rush
hour and are below target receive idle drivers from zones above target.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from faretide.analyses.triggers import (
    EVENT_LEAD,
    RAIN,
    usable_events,
    with_reported_weather,
)
from faretide.functions import clock
from faretide.functions.arithmetic import ratio, total
from faretide.functions.clock import HOURS_PER_WEEK
from faretide.functions.outcomes import is_unmet
from faretide.models.demand import zone_hours
from faretide.models.factors import FactorModel, Term
from faretide.models.holdout import model_store
from faretide.models.surge_context import ride_context
from faretide.operators.joins import join_lookup
from faretide.operators.ordered import with_running_totals
from faretide.operators.temporal import asof_join
from faretide.sources.scratch import materialize

TERMS = (
    Term("zone", ["zone_id"], prior=0.5),
    Term("hour", ["zone_type", "day_type", "hour_of_day"]),
    Term("conditions", ["rain", "event"]),
)
# An hour counts as rush hour for a zone type if open requests are at least this multiple of the baseline.
RUSH_FACTOR = 1.1
# Snapshots and weather reports older than this at the start of the hour are ignored.
MAX_STALENESS_MINUTES = 120
_MARKET_KEYS = ["city", "hour_start"]


def plan_moves(
    *,
    rides: DataFrame,
    supply: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    calendar: DataFrame,
    start: date,
    warehouse: str,
    hours: int = HOURS_PER_WEEK,
    lead_minutes: int = 45,
) -> DataFrame:
    """Publish and return driver moves for each of the `hours` from `start`, training on earlier rides only.

    Returns one row per hour and zone pair in a city, with the number of `drivers` leaving at `dispatch_at`,
    the `trigger`, and the receiving zone's `predicted_requests` and `drivers_online`.

    Also writes `outlook`, with a row and a `status` for every zone-hour, and `unplanned`, the demand
    excluded because its zone has no city (`no_city`) or no valid supply snapshot (`no_supply`).
    """
    zones = zones.select("zone_id", "zone_type", "city")
    start_ts = clock.timestamp_literal(start)
    time_range = start_ts - lit(
        timedelta(minutes=MAX_STALENESS_MINUTES)
    ), start_ts + lit(timedelta(hours=hours))
    supply = supply.filter(col("snapshot_time").between(*time_range))
    weather = weather.filter(col("observed_at").between(*time_range))
    with model_store(rides.sparkSession, warehouse, "driver_prepositioning").commit(
        str(start)
    ) as commit:
        model = FactorModel.fit(_queue_history(rides, zones, start), TERMS, commit)
        features = _join_point_in_time_features(
            zone_hours(zones, start, hours), supply, weather, lead_minutes
        )
        features = features.join(
            _event_hours(calendar, start, hours), ["zone_id", "slot"], "left"
        ).fillna({"event": False})
        outlook = commit.write("outlook", _build_outlook(model.predict(features)))
        unplanned = outlook.filter(col("status") != "ready").groupBy(
            "zone_id", "status", "trigger"
        )
        demand_aggs = count("*").alias("zone_hours"), F.sum("predicted_requests").alias(
            "predicted_requests"
        )
        commit.write("unplanned", unplanned.agg(*demand_aggs))
        moves = match_drivers(compute_supply_balance(outlook))
        dispatch_at = col("hour_start") - lit(timedelta(minutes=lead_minutes))
        return commit.write("rows", moves.select(dispatch_at.alias("dispatch_at"), "*"))


def _queue_history(rides: DataFrame, zones: DataFrame, start: date) -> DataFrame:
    """Aggregate the open requests reported by rides before `start`. These are comparable to driver counts."""
    history = rides.filter(
        (col("request_timestamp") < clock.timestamp_literal(start))
        & (col("open_requests_zone") >= 0)
    )
    aggregated = history.groupBy(*ride_context()).agg(
        count("*").alias("observations"), F.sum("open_requests_zone").alias("observed")
    )
    return materialize(aggregated.drop("zone_type").join(zones, "zone_id"))


def _join_point_in_time_features(
    grid: DataFrame, supply: DataFrame, weather: DataFrame, lead_minutes: int
) -> DataFrame:
    """Add the latest non-stale supply `snapshot`, if any, and a `rain` flag to each zone-hour, as of dispatch."""
    valid_supply = supply.filter(col("drivers_idle").between(0, col("drivers_online")))
    with_snapshot = asof_join(
        grid,
        valid_supply.select(
            "zone_id", "snapshot_time", "drivers_online", "drivers_idle"
        ),
        key="zone_id",
        probe_time="hour_start",
        candidate_time="snapshot_time",
        min_gap=lead_minutes * clock.SECONDS_PER_MINUTE,
        max_gap=MAX_STALENESS_MINUTES * clock.SECONDS_PER_MINUTE,
        name="snapshot",
    )
    markets = grid.select(*_MARKET_KEYS).distinct()
    reports = with_reported_weather(
        markets, weather, "hour_start", lead_minutes, MAX_STALENESS_MINUTES
    )
    rain = reports.select(
        *_MARKET_KEYS, col("reported_weather").eqNullSafe(RAIN).alias("rain")
    )
    return join_lookup(with_snapshot, materialize(rain), _MARKET_KEYS)


def _event_hours(calendar: DataFrame, start: date, hours: int) -> DataFrame:
    """Return the zone-hours in the planning horizon that overlap an event or its `EVENT_LEAD` arrival window."""
    origin_hour = clock.date_to_hour_number(start)
    first = greatest(
        clock.hour_number(col("starts_at") - lit(EVENT_LEAD)) - origin_hour, lit(0)
    )
    last = least(
        clock.hour_number(col("ends_at") - lit(timedelta.resolution)) - origin_hour,
        lit(hours - 1),
    )
    slots = explode(when(first <= last, sequence(first, last)))
    return (
        usable_events(calendar)
        .select("zone_id", slots.alias("slot"), lit(True).alias("event"))
        .distinct()
    )


def _build_outlook(predictions: DataFrame) -> DataFrame:
    is_rush_hour = col("hour_factor") >= RUSH_FACTOR
    trigger = (
        when(col("event"), "event")
        .when(col("rain"), "rain")
        .when(is_rush_hour, "rush_hour")
    )
    status = (
        when(isnull("city"), "no_city")
        .when(isnull("snapshot"), "no_supply")
        .otherwise("ready")
    )
    return predictions.select(
        *_MARKET_KEYS,
        "zone_id",
        status.alias("status"),
        trigger.alias("trigger"),
        col("prediction").cast("decimal(20,2)").alias("predicted_requests"),
        "snapshot.drivers_online",
        "snapshot.drivers_idle",
    )


def compute_supply_balance(outlook: DataFrame) -> DataFrame:
    """Add each zone's driver shortfall (`needs`) and surplus (`spare`). At most one is positive.

    A zone's target share of the city's drivers is proportional to its predicted requests. A zone
    with a trigger needs enough drivers to reach that target, capped at one driver per request. A zone
    above target can spare the surplus, capped at its idle drivers. Only `ready` zones are included.
    """
    outlook = outlook.filter(col("status") == "ready")
    requests = col("predicted_requests")
    online = col("drivers_online")
    coverage = ratio(F.sum(online), F.sum(requests)).alias("drivers_per_request")
    target_drivers = requests * col("drivers_per_request")
    shortfall = when(
        col("trigger").isNotNull(), floor(least(target_drivers, requests) - online)
    )
    surplus = least(floor(online - target_drivers), "drivers_idle")
    return join_lookup(
        outlook, materialize(outlook.groupBy(*_MARKET_KEYS).agg(coverage)), _MARKET_KEYS
    ).withColumns(
        {"needs": greatest(shortfall, lit(0)), "spare": greatest(surplus, lit(0))}
    )


def match_drivers(supply_balance: DataFrame) -> DataFrame:
    """Allocate spare drivers to shortfalls within each city and hour, largest first on both sides.

    Running totals assign an interval to each sending and receiving zone, and a move is the overlap of two
    intervals. Every overlap ends where one of its intervals ends, so each zone joins to a single match:
    the first interval on the opposite side that has not ended yet. This avoids a cross join of zones.
    """
    candidates = supply_balance.withColumns(
        {
            "receives": col("needs") > 0,
            "places": col("needs") + col("spare"),
            "zones": lit(1),
        }
    )
    candidates = candidates.filter(col("places") > 0).withColumn(
        "priority", -col("places")
    )
    intervals = materialize(
        with_running_totals(
            candidates,
            [*_MARKET_KEYS, "receives"],
            ["priority", "zone_id"],
            ["places", "zones"],
        ).select(
            *_MARKET_KEYS,
            "receives",
            "zones",
            col("zones_so_far").alias("rank"),
            (col("places_so_far") - col("places")).alias("start"),
            col("places_so_far").alias("end"),
            struct("zone_id", "trigger", "predicted_requests", "drivers_online").alias(
                "zone"
            ),
        )
    )

    # The running count of ended intervals minus this zone's rank is the count ended on the opposite side.
    match_rank = col("own.zones_so_far") - col("own.rank") + 1
    join_conditions = [col(f"own.{key}") == col(f"other.{key}") for key in _MARKET_KEYS]
    join_conditions += [
        col("other.receives") == ~col("own.receives"),
        col("other.rank") == match_rank,
    ]
    sender = when(col("own.receives"), col("other.zone")).otherwise(col("own.zone"))
    receiver = when(col("own.receives"), col("own.zone")).otherwise(col("other.zone"))
    return (
        with_running_totals(intervals, _MARKET_KEYS, ["end", "receives"], ["zones"])
        .alias("own")
        .join(intervals.alias("other"), join_conditions)
        .select(
            *(f"own.{key}" for key in _MARKET_KEYS),
            sender["zone_id"].alias("from_zone_id"),
            receiver["zone_id"].alias("to_zone_id"),
            (col("own.end") - greatest("own.start", "other.start")).alias("drivers"),
            *(
                receiver[name].alias(name)
                for name in ("trigger", "predicted_requests", "drivers_online")
            ),
        )
        .filter(col("drivers") > 0)
    )


def backtest(moves: DataFrame, rides: DataFrame) -> DataFrame:
    """Summarize actual ride outcomes in a plan's sending and receiving zone-hours.

    Returns one row per `trigger` and `role` (sending or receiving). A good plan shows higher surge and
    more unmet requests on the receiving side.
    """
    planned = (
        moves.withColumnsRenamed({"from_zone_id": "sending", "to_zone_id": "receiving"})
        .unpivot(
            ["trigger", "hour_start", "drivers"],
            ["sending", "receiving"],
            "role",
            "zone_id",
        )
        .groupBy("zone_id", "hour_start", "trigger", "role")
        .agg(F.sum("drivers").alias("drivers"))
    )
    actuals = rides.groupBy(
        "zone_id", clock.hour_start(col("request_timestamp")).alias("hour_start")
    ).agg(
        count("*").alias("rides"),
        F.sum("surge_multiplier").alias("surge_sum"),
        count_if(is_unmet()).alias("unmet"),
    )
    return (
        planned.join(actuals, ["zone_id", "hour_start"], "left")
        .groupBy("trigger", "role")
        .agg(
            count("*").alias("zone_hours"),
            F.sum("drivers").alias("drivers"),
            total("rides").alias("requests"),
            ratio(F.sum("surge_sum"), F.sum("rides")).alias("avg_surge"),
            ratio(100 * F.sum("unmet"), F.sum("rides")).alias("unmet_pct"),
        )
    )
