"""Rides that could have shared a cab: near each other in time and at both ends.

Rides are dealt to tasks by the hour of pickup, with those from just before and after it. Within a task
they are found through small cells of start and end together, and only then compared. Where rides are
dense, cells shrink: a ride whose nearest partner is found close by needs no wider search, so the work
grows with the number of rides and not with that of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions import great_circle_km
from hackney.plans.inputs import staged_trips
from hackney.presets import EARTH_RADIUS_KM
from hackney.session import new_work_dir

RIDE = ["trip_pickup_datetime", "start_lon", "start_lat", "end_lon", "end_lat"]
PARTNER = ["partner_pickup_datetime", *[f"partner_{c}" for c in RIDE[1:]]]
MINUTES, NEAR_KM = 10, 1.0
HOUR = 3600
# Rides that one task looks through at once, and pairs that it compares at once.
TASK_RIDES, TASK_PAIRS = 50_000, 1_000_000
# With more rides than this to compare with each, nearer ones are searched first, down to this reach.
CROWD, LEAST_KM = 40, 0.001
# Allowed for rounding, in km.
SLACK = 1e-7


def rides_of(staged: DataFrame) -> DataFrame:
    """Distinct rides with a pickup time and with both positions known."""
    there = [~((F.col(f"{end}_lon") == 0) & (F.col(f"{end}_lat") == 0)) for end in ("start", "end")]
    return staged.where(F.col(RIDE[0]).isNotNull() & there[0] & there[1]).select(
        RIDE[0], *[(F.col(c) + 0.0).alias(c) for c in RIDE[1:]]).distinct()


class Rides:
    """Rides of one task, with their positions as points in space (km).

    ``table`` has them by cell and time, so that rides which are compared lie near each other in memory.
    """

    def __init__(self, table: pa.Table, minutes: int, near_km: float):
        self.minutes, self.near_km = minutes, near_km
        values = [table[c].to_numpy() for c in RIDE[1:]]
        micros = pc.cast(table[RIDE[0]], pa.int64()).to_numpy()
        second = micros // 1_000_000
        second -= second.min()
        start, end = _points(*values[:2]), _points(*values[2:])
        flat = np.hstack([_from_above(start), _from_above(end)])
        order = np.argsort(_cells(np.floor(flat / (2 * (near_km + SLACK)))) + second)
        self.table, self.values = table.take(order), [v[order] for v in values]
        self.micros, self.second = micros[order], second[order]
        self.start, self.end, self.flat = start[order], end[order], flat[order]
        self.axes = np.ascontiguousarray(self.flat.T)
        self.best = np.full(len(table), np.inf)

    def pairs(self, asking: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of rides that can share, and their gap: for each asking ride at least all partners that
        are nearest, if those are within ``reach`` at both ends."""
        width = 2 * (reach + SLACK)
        keys = _cells(np.floor(self.flat / width))
        # Most cells around a ride are empty at its time. Nearly all of them are passed over without a search.
        reach_s = 60 * self.minutes + 1
        taken = np.zeros(1 << 22, bool)
        for edge in (0, 2 * reach_s):
            taken[_slots(keys, (self.second + edge) // (2 * reach_s))] = True
        keys += self.second
        order = np.argsort(keys)
        keys = keys[order]
        # A reach of half a cell touches two cells on each axis.
        low, second = np.floor(self.flat[asking] / width - 0.5), self.second[asking]
        period = (second + reach_s) // (2 * reach_s)
        found = []
        for step in product((0, 1), repeat=4):
            cell = _cells(low + step)
            some = np.flatnonzero(taken[_slots(cell, period)])
            cell, at = cell[some], second[some]
            first = np.searchsorted(keys, cell + np.maximum(at - reach_s, 0))
            n = np.searchsorted(keys, cell + at + reach_s, "right") - first
            found.append((some[n > 0], first[n > 0], n[n > 0]))
        wide = np.ones(len(asking), bool)
        if reach > LEAST_KM and sum(n.sum() for _, _, n in found) > CROWD * len(asking):
            closer = list(self.pairs(asking, reach / 2))
            wide = self.best[asking] > reach / 2 - SLACK
            # The wider search finds the same pairs again.
            done = np.zeros(len(self.best), bool)
            done[asking[~wide]] = True
            for a, b, gap in closer:
                yield a[done[a]], b[done[a]], gap[done[a]]
        for ride, first, n in found:
            use = np.flatnonzero(wide[ride])
            cuts = np.flatnonzero(np.diff(np.cumsum(n[use]) // TASK_PAIRS)) + 1
            for some in np.split(use, cuts):
                before = np.cumsum(n[some]) - n[some]
                at = np.arange(n[some].sum()) + np.repeat(first[some] - before, n[some])
                yield self.compare(np.repeat(asking[ride[some]], n[some]), order[at])

    def compare(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Those of the pairs that can share and may be the nearest, and their gap.

        Pairs so close to the limit that rounding decides are kept, but replace no other.
        """
        # Rides that are too far apart along one axis of the map are the cheapest to drop.
        for axis in self.axes:
            near = np.abs(axis[a] - axis[b]) <= self.near_km + SLACK
            a, b = a[near], b[near]
        far = []
        for points in (self.end, self.start):
            apart = np.sqrt(((points[a] - points[b]) ** 2).sum(axis=1))
            apart = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(apart / (2 * EARTH_RADIUS_KM), 1))
            near = apart <= self.near_km + SLACK
            a, b, far = a[near], b[near], [*[f[near] for f in far], apart[near]]
        use = np.abs(self.micros[a] - self.micros[b]) <= self.minutes * 60_000_000
        use &= (self.micros[a] != self.micros[b]) | np.any([v[a] != v[b] for v in self.values], axis=0)
        a, b, gap, most = a[use], b[use], (far[0] + far[1])[use], np.maximum(*far)[use]
        sure = most <= self.near_km - SLACK
        np.minimum.at(self.best, a[sure], gap[sure])
        use = gap <= self.best[a] + SLACK
        return a[use], b[use], gap[use]


def _points(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    lon, lat = np.radians(lon), np.radians(lat)
    return EARTH_RADIUS_KM * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)


def _from_above(points: np.ndarray) -> np.ndarray:
    """Points on a plane, seen from above their middle. None are farther apart there than in space."""
    return points @ np.linalg.svd(np.median(points, axis=0)[None])[2][1:].T


def _cells(places: np.ndarray) -> np.ndarray:
    """A number for each cell, with room for seconds in its last 39 bits. Cells may share a number."""
    cell = np.zeros(len(places), np.uint64)
    for place in places.T:
        cell = (cell + place.astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        cell ^= cell >> np.uint64(29)
    return (cell >> np.uint64(40) << np.uint64(39)).view(np.int64)


def _slots(cells: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """A number below 2**22 for each cell and period of time. Others may have the same."""
    return ((cells >> 39) + periods * 0x9E3779B1) & ((1 << 22) - 1)


def best_partners(rides: DataFrame, minutes: int = MINUTES, near_km: float = NEAR_KM) -> DataFrame:
    """Every ride that can share with another one, and its nearest partner.

    Two rides can share if their pickups are at most ``minutes`` apart and both their starts and their
    ends at most ``near_km``. ``gap_km`` adds the two distances; ties go to the partner that comes first
    by pickup time and positions.
    """
    rides = rides.na.drop(subset=RIDE)
    tasks = 1 + rides.count() // TASK_RIDES

    def nearest(table: pa.Table) -> pa.Table:
        found = Rides(table, minutes, near_km)
        asking = np.flatnonzero(found.table["asks"].to_numpy())
        a, b, gap = map(np.concatenate, zip(*found.pairs(asking, near_km), strict=True))
        use = gap <= found.best[a] + SLACK
        ride, partner = (found.table.select(RIDE).take(i[use]) for i in (a, b))
        return pa.table([*ride.columns, *partner.columns], [*RIDE, *PARTNER])

    second = F.unix_seconds(RIDE[0])
    hours = [F.floor((second + edge) / HOUR) for edge in (-60 * minutes - 1, 60 * minutes + 1)]
    dealt = rides.select(*RIDE, F.explode(F.sequence(*hours)).alias("hour")).select(
        *RIDE, (F.col("hour") == F.floor(second / HOUR)).alias("asks"),
        F.pmod(F.xxhash64("hour"), F.lit(tasks)).alias("task"))
    both = [f"{name} {kind}" for names in (RIDE, PARTNER)
            for name, (_, kind) in zip(names, rides.select(*RIDE).dtypes)]
    pairs = dealt.groupBy("task").applyInArrow(nearest, ", ".join(both))
    starts = great_circle_km("start_lat", "start_lon", "partner_start_lat", "partner_start_lon")
    ends = great_circle_km("end_lat", "end_lon", "partner_end_lat", "partner_end_lon")
    apart = F.abs(F.unix_micros(RIDE[0]) - F.unix_micros(PARTNER[0]))
    same = F.lit(True)
    for a, b in zip(RIDE, PARTNER):
        same = same & (F.col(a) == F.col(b))
    pairs = pairs.where(
        (apart <= minutes * 60_000_000) & ~same & (starts <= near_km) & (ends <= near_km))
    best = pairs.groupBy(*RIDE).agg(F.min(F.struct((starts + ends).alias("gap_km"), *PARTNER)).alias("p"))
    return best.select(*RIDE, *[f"p.{c}" for c in PARTNER], "p.gap_km")


def shareable_trips(spark: SparkSession, root: str) -> DataFrame:
    """Rides that could have shared a cab with another ride, with the best partner of each."""
    path = new_work_dir(spark, "rides")
    rides_of(staged_trips(spark, root)).write.parquet(path)
    return best_partners(spark.read.parquet(path))
