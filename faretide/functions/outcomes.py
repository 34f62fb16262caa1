"""Ride outcome expressions. Statuses and reasons are compared exactly; a null status matches no outcome."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Values of `ride_status` and `cancel_reason` that the reports depend on.
COMPLETED = "Completed"
CANCELLED_BY_RIDER = "Cancelled_By_Rider"
NO_DRIVER_FOUND = "No_Driver_Found"
HIGH_SURGE_FARE = "High_Surge_Fare"


def is_completed() -> Column:
    """Return whether the ride was completed."""
    return col("ride_status") == COMPLETED


def is_cancelled() -> Column:
    """Return whether the request has a non-null status other than completed, regardless of who ended it."""
    return col("ride_status") != COMPLETED


def is_rider_cancel() -> Column:
    """Return whether the rider cancelled the request."""
    return col("ride_status") == CANCELLED_BY_RIDER


def is_surge_cancel() -> Column:
    """Return whether the rider cancelled the request because of surge pricing."""
    return is_rider_cancel() & (col("cancel_reason") == HIGH_SURGE_FARE)


def found_no_driver() -> Column:
    """Return whether the request ended with no driver found."""
    return col("ride_status") == NO_DRIVER_FOUND


def is_unmet() -> Column:
    """Flag unmet demand that more drivers might have served: no driver found, or a surge cancellation."""
    return found_no_driver() | is_surge_cancel()


def paid_fare() -> Column:
    """Return the fare for completed rides, otherwise null. Other requests have a quoted fare but no revenue."""
    return when(is_completed(), col("final_fare"))
