"""Validity rules for raw trip rows, as boolean columns that are never NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hackney.functions import strict_timestamp, usable, valid_lat, valid_lon
from hackney.presets import COORDINATE_PAIRS, MAX_PASSENGERS, MIN_PASSENGERS


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def coordinates_valid() -> Column:
    """All four raw coordinates lie on the globe (NULL and NaN fail)."""
    cond = F.lit(True)
    for lon, lat in COORDINATE_PAIRS:
        cond = cond & valid_lon(lon) & valid_lat(lat)
    return _false_if_null(cond)


def at_origin(lon: str, lat: str) -> Column:
    return _false_if_null((F.col(lon) == 0.0) & (F.col(lat) == 0.0))


def problem_flags() -> dict[str, Column]:
    """Each validity problem of a raw row, by code, in report order."""
    pickup = strict_timestamp("Trip_Pickup_DateTime")
    dropoff = strict_timestamp("Trip_Dropoff_DateTime")
    (slon, slat), (elon, elat) = COORDINATE_PAIRS
    fare = F.col("Fare_Amt")
    pax = F.col("Passenger_Count")
    flags = {
        "bad_pickup": pickup.isNull(),
        "bad_dropoff": dropoff.isNull(),
        "negative_duration": _false_if_null(dropoff < pickup),
        "bad_coordinates": ~coordinates_valid(),
        "null_island": at_origin(slon, slat) | at_origin(elon, elat),
        "bad_fare": ~_false_if_null(usable(fare) & (fare >= 0.0)),
        "bad_passengers": ~_false_if_null(pax.between(MIN_PASSENGERS, MAX_PASSENGERS)),
    }
    return flags


def problem_list() -> Column:
    """Array of the problem codes a raw row has, in report order; empty when it has none."""
    return F.array_compact(F.array(*[F.when(c, F.lit(code))
                                     for code, c in problem_flags().items()]))


def first_bad_coordinate() -> tuple[Column, Column]:
    """The first of the four raw coordinates that fails, and why (null, nan, out_of_range)."""
    col_expr, why_expr = None, None
    for lon, lat in COORDINATE_PAIRS:
        for name, limit in ((lon, 180.0), (lat, 90.0)):
            x = F.col(name)
            why = (F.when(x.isNull(), "null").when(F.isnan(x), "nan")
                   .when((x < -limit) | (x > limit), "out_of_range"))
            col_expr = (F.when(why.isNotNull(), F.lit(name)) if col_expr is None
                        else col_expr.when(why.isNotNull(), F.lit(name)))
            why_expr = (F.when(why.isNotNull(), why) if why_expr is None
                        else why_expr.when(why.isNotNull(), why))
    return col_expr, why_expr
