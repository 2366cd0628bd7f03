"""Column builders for coordinates: bounds checks, great-circle distance and grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hackney.presets import EARTH_RADIUS_KM


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c: str | Column) -> Column:
    """True when a double is neither NULL nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def valid_lon(c: str | Column) -> Column:
    """Longitude in [-180, 180], ends included.

    Plain comparisons, so the test pushes into Parquet scans: NaN fails because Spark orders it
    above every number, and NULL gives NULL, which a filter drops. Wrap in ``coalesce(.., False)``
    to use it as a value.
    """
    x = _col(c)
    return (x >= -180.0) & (x <= 180.0)


def valid_lat(c: str | Column) -> Column:
    """Latitude in [-90, 90], ends included; see :func:`valid_lon` for NULL and NaN."""
    x = _col(c)
    return (x >= -90.0) & (x <= 90.0)


def great_circle_km(lat1: str | Column, lon1: str | Column, lat2: str | Column,
                    lon2: str | Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    The haversine term is clamped to [0, 1] so rounding near antipodes, or latitudes beyond the
    poles, cannot turn the distance into NaN. NULL in any coordinate gives NULL.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when((a > 1.0) & ~F.isnan(a), F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def grid_cell(c: str | Column, scale: float = 100.0) -> Column:
    """floor(value * scale) as a long; NULL for NULL, NaN or values beyond any real coordinate."""
    x = _col(c)
    return F.when(usable(x) & (F.abs(x) <= 1.0e6), F.floor(x * F.lit(scale)))


def grid_index(c: str | Column, size: Column | float) -> Column:
    """floor(value / size): the cell of a coordinate on a grid of the given cell size."""
    x = _col(c)
    s = size if isinstance(size, Column) else F.lit(float(size))
    return F.when(usable(x) & (F.abs(x) <= 1.0e6), F.floor(x / s))
