"""DuckDB equivalents of the queries that are fully expressible in SQL, implemented independently of the Spark code."""

from importlib.resources import files

EXACT_DEDUP_SQL = (files(__package__) / "sql" / "exact_dedup.sql").read_text("utf-8")
WARC_ROUND_TRIP_SQL = (files(__package__) / "sql" / "warc_round_trip.sql").read_text(
    "utf-8"
)
