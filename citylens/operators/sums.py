"""Totals of the points around each target, without going through every pair.

In a dense city a target has very many points within the radius, and their
pairs grow with the square of the data. Here points and targets meet by grid
cell, and within a cell the points are halved again and again: a part that
lies wholly within the radius of a target is added at once, one wholly beyond
it is left out, and only parts on the border are looked into. Pairs so close to
the radius that rounding decides are handed back, and ``haversine_km`` settles
them as it does in ``radius_join``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylens.functions.geo import EARTH_RADIUS_KM, grid_cell_size, haversine_km
from citylens.operators.radius import around
from citylens.operators.salting import split_heavy

FEW_POINTS = 128  # so few are measured one by one
TARGETS_AT_ONCE = 16_384
GROUPS_AT_ONCE = 8  # so many groups of points are added up together
BORDER = ["lat", "lon", "t_lat", "t_lon"]


def sums_within(points: DataFrame, targets: DataFrame, radius_km: float, *, by: tuple[str, ...] = (),
                target_key: str = "block_id", earth_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Per ``by`` and target with a point within the radius: the sums of ``n`` and ``weight``.

    ``points`` needs ``lat``, ``lon``, ``n`` (long), ``weight`` (double) and the
    ``by`` columns; ``targets`` needs ``target_key``, ``lat`` and ``lon``. Both are
    read more than once, so they should be at hand rather than computed here.
    """
    copies, home = around(targets.select(target_key, "lat", "lon"), radius_km, earth_radius_km)
    located = points.select(*by, "lat", "lon", "n", "weight", home.alias("_home")).where("_home IS NOT NULL")
    copies = copies.join(located.select(F.col("_home").alias("_cell")).distinct(), "_cell", "left_semi")
    located, copies = split_heavy(located, "_home", copies, "_cell")
    # The rows are few bytes but much work, so adaptive execution must not put them into a few tasks.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = located.repartition(tasks, "_home", "_salt").groupBy("_home", "_salt")
    right = copies.repartition(tasks, "_cell", "_target_salt").groupBy("_cell", "_target_salt")
    schema = T.StructType([*[points.schema[c] for c in by], targets.schema[target_key], T.StructField("n", T.LongType()),
                           T.StructField("weight", T.DoubleType()), *[T.StructField(c, T.DoubleType()) for c in BORDER]])
    chord = grid_cell_size(radius_km, earth_radius_km)

    def add_up(near: pa.Table, around_them: pa.Table) -> pa.Table:
        return _cell_sums(near, around_them, list(by), target_key, chord)

    settled = F.col("lat").isNull() | (haversine_km(*[F.col(c) for c in BORDER], earth_radius_km) <= radius_km)
    return (left.cogroup(right).applyInArrow(add_up, schema).where(settled)
            .groupBy(*by, target_key).agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")))


def _unit_vectors(places: pa.Table) -> np.ndarray:
    lat, lon = (np.radians(places[c].to_numpy()) for c in ("lat", "lon"))
    return np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _cell_sums(points: pa.Table, targets: pa.Table, by: list[str], target_key: str, chord: float) -> pa.Table:
    """The sums of one cell, and the pairs on the border with their coordinates."""
    where, to = _unit_vectors(points), _unit_vectors(targets)
    values = np.column_stack([points["n"].to_numpy(), points["weight"].to_numpy()]).astype(float)
    group = np.zeros(len(where), dtype=np.int64)
    for c in by:
        codes = points[c].combine_chunks().dictionary_encode(null_encoding="encode")
        group = group * (len(codes.dictionary) + 1) + codes.indices.to_numpy()
    rows, chosen, sums = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty((0, 2))]
    border: list[tuple[np.ndarray, np.ndarray]] = [(rows[0], rows[0])]
    _, first, group = np.unique(group, return_index=True, return_inverse=True)
    for start in range(0, first.size, GROUPS_AT_ONCE):
        # Each group has its own two columns, so that distances are measured once for all of them.
        some = first[start:start + GROUPS_AT_ONCE]
        members = np.flatnonzero((group >= start) & (group < start + some.size) & np.isfinite(where).all(axis=1))
        apart = np.zeros((members.size, some.size, 2))
        apart[np.arange(members.size), group[members] - start] = values[members]
        total = np.zeros((len(to), 2 * some.size))
        if members.size and len(to):
            found_here: list[tuple[np.ndarray, np.ndarray]] = []
            _add(where[members], apart.reshape(members.size, -1), np.arange(members.size), to, np.arange(len(to)), chord,
                 total, found_here)
            border += [(members[p], t) for p, t in found_here]
        total = total.reshape(len(to), some.size, 2)
        found, which = np.nonzero(total[:, :, 0])
        rows.append(some[which])
        chosen.append(found)
        sums.append(total[found, which])
    p, t = (np.concatenate(x) for x in zip(*border))
    row, target, total = np.concatenate([*rows, p]), np.concatenate([*chosen, t]), np.concatenate([*sums, values[p]])
    open_pair = np.arange(row.size) < row.size - p.size  # True: settled, so without coordinates
    places = [points["lat"].to_numpy()[row], points["lon"].to_numpy()[row],
              targets["lat"].to_numpy()[target], targets["lon"].to_numpy()[target]]
    return pa.table([*[points[c].take(pa.array(row)) for c in by], targets[target_key].take(pa.array(target)),
                     pa.array(total[:, 0].astype(np.int64)), pa.array(total[:, 1]),
                     *[pa.array(x, mask=open_pair) for x in places]], names=[*by, target_key, "n", "weight", *BORDER])


def _add(where: np.ndarray, values: np.ndarray, members: np.ndarray, to: np.ndarray, near: np.ndarray, chord: float,
         total: np.ndarray, border: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Add the ``members`` of the points to the ``near`` targets that they are in reach of."""
    margin = 1e-8 * chord + 1e-14
    here = where[members]
    low, high = here.min(axis=0), here.max(axis=0)
    centre = (low + high) / 2
    reach = np.sqrt(((here - centre) ** 2).sum(axis=1).max())
    apart = to[near] - centre
    away = np.sqrt(np.einsum("ij,ij->i", apart, apart))
    whole = away + reach < chord - margin
    if whole.any():
        total[near[whole]] += values[members].sum(axis=0)
    near = near[~whole & (away - reach <= chord + margin)]
    if not near.size:
        return
    if members.size > FEW_POINTS:
        middle = members.size // 2
        order = np.argpartition(here[:, np.argmax(high - low)], middle)
        for half in (order[:middle], order[middle:]):
            _add(where, values, members[half], to, near, chord, total, border)
        return
    # |a - b|² = |a|² - 2ab + |b|² as one product; seen from the centre, the numbers are small enough to be exact.
    b = here - centre
    b = np.vstack([-2 * b.T, np.ones(len(b)), (b ** 2).sum(axis=1)])
    for part in np.array_split(near, 1 + near.size // TARGETS_AT_ONCE):
        a = to[part] - centre
        squares = np.column_stack([a, (a ** 2).sum(axis=1), np.ones(len(a))]) @ b
        inside = squares < (chord - margin) ** 2
        total[part] += inside @ values[members]
        reached = squares <= (chord + margin) ** 2
        if np.count_nonzero(reached) > np.count_nonzero(inside):  # rare, and counting is much faster than finding
            t, p = np.nonzero(reached != inside)
            border.append((members[p], part[t]))
