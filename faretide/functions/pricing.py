"""Pricing definitions and column expressions: surge bands, surge caps and non-surge fares."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, try_divide, when

from faretide.schemas import AMOUNT


def _lookup_amount(key: Column, amounts: Mapping[str, Decimal]) -> Column:
    """Look up `key` in `amounts`, returning null if there is no match."""
    lookup_expr = lit(None)
    for name, amount in amounts.items():
        lookup_expr = when(key == name, amount).otherwise(lookup_expr)
    return lookup_expr.cast(AMOUNT)


@dataclass(frozen=True)
class SurgeBands:
    """Named surge multiplier ranges, defined by their lower bounds in ascending order.

    Lower bounds are inclusive. The first band also includes all values below its lower bound.
    """

    lower_edges: Mapping[str, Decimal]

    def label(self) -> Column:
        """Derive the `surge_band` column from `surge_multiplier`."""
        multiplier = col("surge_multiplier")
        (lowest_label, _), *higher_bands = self.lower_edges.items()
        band = lit(lowest_label)
        for name, lower_bound in higher_bands:
            band = when(multiplier >= lower_bound, name).otherwise(band)
        return band.alias("surge_band")

    def lower_edge(self) -> Column:
        """Return the lower bound of the row's `surge_band`, which also serves as a sort key."""
        return _lookup_amount(col("surge_band"), self.lower_edges)


# Band labels and lower bounds for the standard reports.
FIVE_BANDS = SurgeBands(
    {
        "1.0x": Decimal("1.0"),
        "1.1-1.3x": Decimal("1.1"),
        "1.3-1.5x": Decimal("1.3"),
        "1.5-1.8x": Decimal("1.5"),
        "1.8x+": Decimal("1.8"),
    }
)
# Band labels and lower bounds for the cap analysis, which needs finer granularity at high multipliers.
SIX_BANDS = SurgeBands(
    {
        "1.0x": Decimal("1.0"),
        "1.1-1.3x": Decimal("1.1"),
        "1.3-1.5x": Decimal("1.3"),
        "1.5-1.8x": Decimal("1.5"),
        "1.8-2.2x": Decimal("1.8"),
        "2.2x+": Decimal("2.2"),
    }
)


class Cap(NamedTuple):
    """The recommended surge cap range for a zone type. Repricing and alerts use `low`."""

    low: Decimal
    high: Decimal


Caps = Mapping[str, Cap]

# The cap policy by zone type. Types that are not listed have no cap.
RECOMMENDED_CAPS: Caps = {
    "Residential": Cap(Decimal("1.5"), Decimal("1.5")),
    "Business": Cap(Decimal("1.6"), Decimal("1.6")),
    "Tech park": Cap(Decimal("1.8"), Decimal("1.8")),
    "Nightlife": Cap(Decimal("2.0"), Decimal("2.2")),
    "Airport": Cap(Decimal("2.0"), Decimal("2.2")),
}


def cap_low(caps: Caps = RECOMMENDED_CAPS) -> Column:
    """Return the lower bound of the cap for the row's `zone_type`, or null if it is uncapped."""
    return _lookup_amount(
        col("zone_type"), {zone_type: cap.low for zone_type, cap in caps.items()}
    )


def cap_high(caps: Caps = RECOMMENDED_CAPS) -> Column:
    """Return the upper bound of the cap for the row's `zone_type`, or null if it is uncapped."""
    return _lookup_amount(
        col("zone_type"), {zone_type: cap.high for zone_type, cap in caps.items()}
    )


def is_surged() -> Column:
    """Return whether the ride was quoted with a surge multiplier above 1."""
    return col("surge_multiplier") > 1


def flat_fare() -> Column:
    """Return the fare without surge, or null if the multiplier is 0."""
    return try_divide("final_fare", "surge_multiplier")


def surge_premium() -> Column:
    """Return the portion of the fare added by surge, or null if the multiplier is 0."""
    return col("final_fare") - flat_fare()


def fare_above_cap(cap: Column) -> Column:
    """Return the portion of the fare that `cap` would remove, or null unless the multiplier exceeds `cap`."""
    multiplier = col("surge_multiplier")
    # Limit operand precision so that Spark does not reduce the scale of the product.
    excess_share = (try_divide((multiplier - cap).cast(AMOUNT), multiplier)).cast(
        "decimal(19,18)"
    )
    return when(
        multiplier > cap, (col("final_fare") * excess_share).cast("decimal(28,16)")
    )
