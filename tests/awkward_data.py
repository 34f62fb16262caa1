"""Small input tables with a high density of edge cases.

All data here, including the corrupted text and the malformed CSV lines, is synthetic.
Timestamps are aligned to a coarse grid to produce ties and exact window boundaries, and cover the
spring-forward daylight saving transition in the test session's time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from faretide.schemas import FORECASTS_SCHEMA, RIDE_COLUMNS, SUPPLY_SCHEMA
from tests.support import write_parquet

SAMPLE_DAYS = [datetime(2025, 3, day) for day in (2, 8, 9, 10, 16, 30)] + [
    datetime(2025, 4, day) for day in (6, 7, 9)
]
ZONES = [
    {
        "zone_id": "Z1",
        "zone_name": 'Gate "A", East',
        "city": "Alder",
        "zone_type": "Airport",
    },
    {
        "zone_id": "Z2",
        "zone_name": " Café\nRow ",
        "city": "Alder",
        "zone_type": "Residential",
    },
    {"zone_id": "Z3", "zone_name": None, "city": "Birch", "zone_type": "Tech park"},
    {"zone_id": "z1", "zone_name": "", "city": None, "zone_type": "Transit hub"},
    {"zone_id": "", "zone_name": "雨 🚕", "city": "", "zone_type": None},
    {
        "zone_id": "Z9",
        "zone_name": "Never served",
        "city": "Birch",
        "zone_type": "Business",
    },
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "-2",
        "+3",
        ".5",
        "5.",
        "1e1",
        "1E-9",
        " 7 ",
        "7\n",
        "1,5",
        "１２",
        "0x1F",
    ),
    *(
        "0",
        "0.0000004",
        "007.50",
        "1.2345675",
        "999999999999",
        "1000000000000",
        "2147483648",
        "9" * 45,
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "soon",
        "2025-03-09",
        "2025-03-09T02:30:00",
        "2025-03-09 02:30:00.5",
        "2025-03-09 02:30:00\n",
    ),
    *(
        "2025-02-30 10:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09 10:00:60",
        "0000-01-01 00:00:00",
    ),
    *("1969-12-31 23:59:59", "2024-02-29 00:00:00"),
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    'said "no", twice',
    '""',
    "two\nlines",
    "a\r\nb\r",
    "back\\slash\\",
    "#1",
    "🚕￮",
    "NULL",
]


class _RecordGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def mostly(self, default, edge_cases, edge_case_rate: float = 0.08):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def hot_or(self, hot_key: str, prefix: str, n_other_keys: int) -> str | None:
        return self.mostly(
            self.mostly(
                f"{prefix}{self.random.randrange(n_other_keys)}", [hot_key], 1 / 3
            ),
            [None, ""],
            0.06,
        )

    def time(self, fractional_seconds: bool = False) -> datetime:
        jitter_seconds = [1, -1, 0.5, -0.000001] if fractional_seconds else [1, -1]
        offset = timedelta(
            minutes=15 * self.random.randrange(-4, 20),
            seconds=self.mostly(0, jitter_seconds, 0.3),
        )
        return self.random.choice(SAMPLE_DAYS) + offset

    def number(self, low: float, high: float, decimals: int) -> str | None:
        return self.mostly(
            f"{self.random.uniform(low, high) * self.mostly(1, [0.01, 3, 90]):.{decimals}f}",
            EDGE_CASE_NUMBERS,
        )

    def zone(self) -> dict:
        zone = self.mostly(self.random.choice(ZONES[:-1]), ZONES[:1], 1 / 3)
        return {
            name: self.mostly(value, [None, "Unknown", "AIRPORT"], 0.04)
            for name, value in zone.items()
        }

    def ride(self) -> dict:
        choice = self.random.choice
        status = choice(
            ["Completed"] * 6
            + ["Cancelled_By_Rider"] * 3
            + ["No_Driver_Found", "Cancelled_By_Driver"]
        )
        multiplier = choice(
            [
                "0.9",
                "1",
                "1.0",
                "1.01",
                "1.1",
                "1.2345",
                "1.3",
                "1.5",
                "1.6",
                "1.8",
                "2",
                "2.2",
                "2.75",
            ]
        )
        return {
            "ride_id": self.mostly(
                f"R{self.random.randrange(6000)}",
                ["hot", "hot", None, "", "r1", "R1 "],
                0.2,
            ),
            **self.zone(),
            "request_timestamp": self.mostly(str(self.time()), EDGE_CASE_TIMESTAMPS),
            "vehicle_type": self.mostly("Mini", EDGE_CASE_STRINGS),
            "distance_km": self.number(1, 20, 6),
            "duration_min": self.number(-5, 60, 1),
            "drivers_online_zone": self.number(0, 50, 0),
            "open_requests_zone": self.number(0, 80, 0),
            "dsr": self.mostly(
                f"{self.random.uniform(-1, 3):.2f}", [None, "", "+1.5", "#ERR"]
            ),
            "surge_multiplier": self.mostly(multiplier, EDGE_CASE_NUMBERS[:-4]),
            "base_fare": self.number(50, 200, 1),
            "final_fare": self.number(60, 400, 2),
            "driver_eta_min": self.number(1, 15, 1),
            "weather_flag": self.mostly(choice(["Clear", "Rain"]), [None, "", "rain"]),
            "event_flag": self.mostly(choice(["None", "None", "Event"]), [None, ""]),
            "ride_status": self.mostly(status, [None, "", "completed"]),
            "cancel_reason": self.mostly(
                None if status == "Completed" else "High_Surge_Fare",
                EDGE_CASE_STRINGS,
                0.3,
            ),
            "rider_id": self.hot_or("kiosk", "P", choice([3, 150])),
            "driver_id": self.hot_or("fleet", "D", 20),
            "payment_mode": self.mostly("Card", EDGE_CASE_STRINGS),
        }

    def snapshot(self) -> dict:
        counts = {
            name: self.mostly(self.random.randrange(1, 40), [None, 0, -3])
            for name in SUPPLY_SCHEMA.names[2:]
        }
        return {
            "zone_id": self.zone()["zone_id"],
            "snapshot_time": self.mostly(self.time(True), [None]),
            **counts,
        }

    def report(self) -> dict:
        flag = self.random.choice(["Clear", "Rain", "rain", "", None])
        return {
            "city": self.zone()["city"],
            "observed_at": self.mostly(self.time(True), [None]),
            "weather_flag": flag,
        }

    def forecast(self, forecast_id: int) -> dict:
        valid_at = self.time().replace(minute=0)
        issued_at = valid_at - timedelta(
            minutes=self.random.choice([30, 60, 60, 180]),
            seconds=self.mostly(0, [-0.5]),
        )
        values = (
            self.zone()["city"],
            issued_at,
            valid_at,
            self.mostly(self.random.random(), [0, 1, -1, 999], 0.3),
        )
        return {
            "forecast_id": forecast_id,
            **{
                n: self.mostly(v, [None])
                for n, v in zip(FORECASTS_SCHEMA.names[1:], values)
            },
        }

    def event(self, calendar_id: int) -> dict:
        starts_at = self.time(True)
        ends_at = self.mostly(
            starts_at
            + timedelta(minutes=self.random.choice([-15, 0, 15, 120, 60 * 24 * 20])),
            [None],
        )
        return {
            "calendar_id": calendar_id,
            "zone_id": self.zone()["zone_id"],
            "starts_at": starts_at,
            "ends_at": ends_at,
        }

    def with_repeats(self, records: list[dict]) -> list[dict]:
        with_duplicates = (
            records
            + self.random.choices(records, k=len(records) // 10)
            + records[:1] * (len(records) // 10)
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def csv_files(
        self, prefix: str, columns, make_record, malformed_lines: list[str]
    ) -> list[dict]:
        def format_field(value) -> str:
            text = str(value).replace("\n", " ")
            needs_quotes = (
                text == ""
                or any(char in text for char in '",\r')
                or self.random.random() < 0.1
            )
            return (
                ""
                if value is None
                else '"' + text.replace('"', '""') + '"' if needs_quotes else text
            )

        def make_valid_lines(n: int) -> list[str]:
            return [
                ",".join(format_field(record[name]) for name in columns)
                for record in (make_record() for _ in range(n))
            ]

        files = [
            [],
            make_valid_lines(40) * 2,
            ["," * (len(columns) - 1)],
            malformed_lines,
            make_valid_lines(5),
        ]
        files += [
            [*make_valid_lines(2), line, *make_valid_lines(1)]
            for line in malformed_lines
        ]
        return [
            {
                "file_name": f"{prefix} {file_no}.csv",
                "line_no": line_no,
                "line_text": text,
            }
            for file_no, lines in enumerate(files)
            for line_no, text in enumerate([",".join(columns), *lines], 1)
        ]

    def delivered_snapshot(self) -> dict:
        drivers_online = self.mostly(7, [" 7", "+7 ", "-2147483648", "007"], 0.5)
        return {
            **self.snapshot(),
            "snapshot_time": self.mostly(self.time(), [None]),
            "drivers_online": drivers_online,
        }


def make_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the records for every input table, keyed by table name."""
    generator = _RecordGenerator(seed)
    malformed_ride_lines = [
        "",
        "a," * 21 + "a",
        "a," * 23 + "a",
        *("a," * 22 + suffix for suffix in ('"a', 'a"b', '"a"b', ' "a"')),
    ]
    malformed_supply_lines = [
        *(
            "Z1,,1,2",
            '"Z1,,1,2,3',
            "Z1,2025-02-30 00:00:00,1,2,3",
            "Z1,2025-03-03,1,2,3",
            'Z1,"",1,2,3',
        ),
        *("Z1,,1.0,2,3", "Z1,,1,2147483648,3", 'Z1,,1,2,""', "Z1,,1,2,３"),
    ]
    updates = [
        {"update_id": n, "received_at": generator.time(True), **generator.ride()}
        for n in range(700)
    ]
    return {
        "stg_rides_raw": generator.with_repeats(
            [generator.ride() for _ in range(3000)]
        ),
        "ride_updates": generator.with_repeats(updates),
        "zones_dim": ZONES,
        "driver_supply_snapshot": generator.with_repeats(
            [generator.snapshot() for _ in range(500)]
        ),
        "ride_csv_lines": generator.csv_files(
            "rides", RIDE_COLUMNS, generator.ride, malformed_ride_lines
        ),
        "supply_csv_lines": generator.csv_files(
            "supply",
            SUPPLY_SCHEMA.names,
            generator.delivered_snapshot,
            malformed_supply_lines,
        ),
        "weather_reports": generator.with_repeats(
            [generator.report() for _ in range(250)]
        ),
        "event_calendar": [generator.event(calendar_id) for calendar_id in range(80)],
        "weather_forecasts": generator.with_repeats(
            [generator.forecast(forecast_id) for forecast_id in range(900)]
        ),
    }


def write_tables(data_dir: Path, seed: int = 1) -> None:
    """Write every input table to the data directory as Parquet."""
    for table, records in make_tables(seed).items():
        write_parquet(data_dir / f"{table}.parquet", table, records)
