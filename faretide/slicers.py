"""Dashboard slicers for filtering rides by date range, city and zone type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from faretide.functions import clock


@dataclass(frozen=True)
class Slice:
    """Optional ride filters, combined with AND. Date bounds are inclusive, and strings must match exactly."""

    first_date: date | None = None
    last_date: date | None = None
    cities: Sequence[str] | None = None
    zone_types: Sequence[str] | None = None

    def covers(self, iso_date: str) -> bool:
        """Return whether a yyyy-mm-dd date falls within the date range."""
        return (
            (self.first_date or date.min)
            <= date.fromisoformat(iso_date)
            <= (self.last_date or date.max)
        )

    def of(self, rides_df: DataFrame) -> DataFrame:
        """Filter rides to this slice. The result can be passed to any analysis."""
        if self.first_date or self.last_date:
            bounds = self.first_date or date.min, self.last_date or date.max
            rides_df = rides_df.filter(
                clock.request_date().between(
                    *(clock.timestamp_literal(bound).cast("date") for bound in bounds)
                )
            )
        for column, allowed_values in (
            ("city", self.cities),
            ("zone_type", self.zone_types),
        ):
            if allowed_values is not None:
                rides_df = rides_df.filter(col(column).isin(list(allowed_values)))
        return rides_df


ALL_RIDES = Slice()
