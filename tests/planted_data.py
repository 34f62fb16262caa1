"""Six weeks of synthetic rides with known patterns for the models to recover, plus a few outliers."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from typing import NamedTuple

from tests.support import SURGE_CANCEL, make_ride_records, write_parquet


class Pattern(NamedTuple):
    busy_hours: range
    cancel_slope: float


ZONE_TYPES = {
    "Airport": Pattern(range(4, 7), 1.0),
    "Residential": Pattern(range(7, 10), 3.0),
    "Harbour": Pattern(range(12, 15), 2.0),
    "Business": Pattern(range(17, 20), 2.5),
    "Nightlife": Pattern(range(21, 24), 1.5),
}
ZONES = [
    {"zone_id": f"{zone_type} {n}", "zone_type": zone_type, "city": "Alder"}
    for zone_type in ZONE_TYPES
    for n in (1, 2)
]
OUTLIER_RIDES = [
    {"request_timestamp": "1970-01-05 00:00:00", "zone_id": "Airport 1"},
    {"request_timestamp": "2025-03-09 02:30:00", "surge_multiplier": "0"},
    {
        "request_timestamp": "2025-03-20 10:00:00",
        "surge_multiplier": "9",
        "zone_id": None,
        "zone_type": None,
    },
    {
        "request_timestamp": "2025-04-07 00:00:00",
        "zone_id": "",
        "zone_type": "AIRPORT",
        "rider_id": "",
    },
    {
        "request_timestamp": "2025-04-08 10:00:00",
        "zone_type": None,
        "driver_eta_min": None,
        "weather_flag": None,
    },
    {"request_timestamp": "2025-04-09 10:00:00", "ride_status": None, "rider_id": None},
]


def _generate_rider_rides(rider_index: int, rng: Random) -> Iterator[dict]:
    """Yield one rider's rides at a fixed daily probability. The rider may churn after a surge cancellation."""
    ride_probability = rng.choice([0.05, 0.15, 0.9])
    for day in range(42):
        if rng.random() > ride_probability:
            continue
        zone = rng.choices(ZONES, weights=[3, 1] * len(ZONE_TYPES))[0]
        pattern = ZONE_TYPES[zone["zone_type"]]
        hour = rng.choice(rng.choice([pattern.busy_hours, range(24)]))
        is_raining = rng.random() < 0.2
        multiplier = round(
            1
            + 0.6 * (hour in pattern.busy_hours)
            + 0.3 * is_raining
            + rng.uniform(0, 0.4),
            2,
        )
        is_cancelled = rng.random() < 1 / (
            1 + math.exp(3 - pattern.cancel_slope * (multiplier - 1))
        )
        yield {
            **zone,
            "rider_id": f"P{rider_index}",
            "request_timestamp": str(
                datetime(2025, 3, 3, hour) + timedelta(day, rng.randrange(3600))
            ),
            "weather_flag": "Rain" if is_raining else "Clear",
            "surge_multiplier": str(multiplier),
            **(SURGE_CANCEL if is_cancelled else {}),
        }
        if is_cancelled and rng.random() < 0.1:
            return


def write_tables(data_dir: Path) -> None:
    """Write the staging and zone dimension tables to `data_dir`, including one zone with no rides."""
    rng = Random(7)
    rides = [
        ride
        for rider_index in range(900)
        for ride in _generate_rider_rides(rider_index, rng)
    ]
    write_parquet(
        data_dir / "stg_rides_raw.parquet",
        "stg_rides_raw",
        make_ride_records(rides + OUTLIER_RIDES),
    )
    write_parquet(
        data_dir / "zones_dim.parquet",
        "zones_dim",
        [*ZONES, {"zone_id": "never served"}],
    )
