"""K-means for many numbers of clusters at once, and the silhouette of each.

Rows at one place are one weighted point. Every Lloyd step is one pass over the
points for all numbers of clusters that have not settled yet.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Points from which starting centres are drawn; the steps that follow use all of them.
START_POINTS = 20_000
#: Cells into which points are first summed up, parts into which the side of a cell is cut, and points that are looked at singly.
CELLS, PARTS, SINGLE_POINTS = 4096, 8, 20_000
#: Map cells compared with all others at a time.
CELL_ROWS = 256


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distance = ((x[:, None] - centres) ** 2).sum(2)
    return distance.argmin(1), distance.min(1)


def starting_centres(x: np.ndarray, weight: np.ndarray, most: int, seed: int = 0) -> np.ndarray:
    """Up to ``most`` distinct points, each drawn by its squared distance from those before."""
    rng = np.random.default_rng(seed)
    chosen, distance = [int(rng.choice(len(x), p=weight / weight.sum()))], None
    while len(chosen) < most:
        last = ((x - x[chosen[-1]]) ** 2).sum(1)
        distance = last if distance is None else np.minimum(distance, last)
        if not (share := distance * weight).any():
            break
        chosen.append(int(rng.choice(len(x), p=share / share.sum())))
    return x[chosen]


def settle(x: np.ndarray, weight: np.ndarray, centres: np.ndarray) -> tuple[float, np.ndarray]:
    """Lloyd steps on weighted points until the cost no longer falls: the cost and the centres."""
    least = np.inf
    while True:
        mine, distance = _nearest(x, centres)
        cost = float((distance * weight).sum())
        if not cost < least:
            return cost, centres
        size = np.bincount(mine, weight, len(centres))
        means = np.stack([np.bincount(mine, weight * c, len(centres)) for c in x.T], 1) / np.maximum(size, 1)[:, None]
        least, centres = cost, np.where(size[:, None] > 0, means, centres)


def settled_start(x: np.ndarray, weight: np.ndarray, k: int, seed: int, draws: int) -> np.ndarray:
    """The best of several draws of up to ``k`` starting centres, each settled on these points."""
    return min((settle(x, weight, starting_centres(x, weight, k, seed + draw)) for draw in range(draws)), key=lambda f: f[0])[1]


def _summary(points: DataFrame, low: list[float], side: float, cut: np.ndarray | None = None) -> np.ndarray:
    """Points (``x, y``) summed up in cells: ``level, column, row, n``, both means, both least and both greatest values.

    Cells of level 0 have this ``side``, and those of the next level are ``PARTS`` times
    as narrow. With ``cut``, the parts of those cells, or their single points if they hold few.
    """
    at = lambda level: [F.floor((F.col(c) - F.lit(o)) / F.lit(side / PARTS ** level)).cast("double") for c, o in zip("xy", low)]
    if cut is None:
        cells = points.select(F.lit(0).alias("level"), *at(0), "x", "y").toDF("level", "i", "j", "x", "y")
    else:
        single, parts = cut[:, 3].sum() <= SINGLE_POINTS, []
        for level in np.unique(cut[:, 0]).astype(int).tolist():
            wide = points.sparkSession.createDataFrame(cut[cut[:, 0] == level, 1:3].tolist(), "i double, j double")
            mine = points.select(*at(level), "x", "y").toDF("i", "j", "x", "y").join(F.broadcast(wide), ["i", "j"], "left_semi")
            parts.append(mine.select(F.lit(level + 1), *(["x", "y"] if single else at(level + 1)), "x", "y")
                         .toDF("level", "i", "j", "x", "y"))
        cells = functools.reduce(DataFrame.union, parts)
    found = cells.groupBy("level", "i", "j").agg(F.count(F.lit(1)), *[f(c) for f in (F.avg, F.min, F.max) for c in ("x", "y")])
    return np.array(found.collect(), float).reshape(-1, 10)


def _wide(cells: np.ndarray) -> np.ndarray:
    """Whether a cell holds points at different places."""
    width = cells[:, 8:10] - cells[:, 6:8]
    return (width > 0).any(1) & np.isfinite(width).all(1)


def _crossed(cells: np.ndarray, centres: np.ndarray, margin: float = 0.0) -> np.ndarray:
    """Whether the points of a cell, with a ``margin`` of so many widths around it, may be nearest to different centres."""
    mine, _ = _nearest(cells[:, 4:6], centres)
    border = margin * (cells[:, 8:10] - cells[:, 6:8])
    box = np.concatenate([cells[:, 6:8] - border, cells[:, 8:10] + border], 1)
    crossed = np.zeros(len(cells), bool)
    for x in (0, 2):
        for y in (1, 3):
            distance = ((box[:, None, [x, y]] - centres) ** 2).sum(2)
            own = distance[np.arange(len(cells)), mine].copy()
            distance[np.arange(len(cells)), mine] = np.inf
            crossed |= distance.min(1) <= own
    return crossed & _wide(cells)


def settled_curve(points: DataFrame, sizes: list[int], seed: int = 0, draws: int = 3) -> dict[int, np.ndarray]:
    """Centres for every number of clusters in ``sizes``, settled on all ``points`` (``x, y``).

    Points are summed up in cells, narrower where there are many, and Lloyd steps move whole cells. A cell
    that a border between clusters crosses is cut into smaller ones, until every cell
    lies in one cluster: then each centre is the mean of the points nearest to it. So the
    table is read once for each width of cells, not in every step.
    """
    low_x, low_y, high_x, high_y = points.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    if low_x is None:
        return {}
    low, spans = [low_x, low_y], [high_x - low_x, high_y - low_y]
    side = max(max(spans) / CELLS, (spans[0] * spans[1] / CELLS) ** 0.5) or 1.0
    cells = _summary(points, low, side)
    refined = lambda cut: np.concatenate([cells[~cut], _summary(points, low, side, cells[cut])])
    while (full := _wide(cells) & (cells[:, 3] > 4 * cells[:, 3].sum() / CELLS)).any():
        cells = refined(full)
    centres = {k: settled_start(cells[:, 4:6], cells[:, 3], k, seed, draws) for k in sizes}
    while any(_crossed(cells, c).any() for c in centres.values()):
        # Borders move a little when cells are cut, so those beside them are cut too.
        cells = refined(np.any([_crossed(cells, c, 2.0) for c in centres.values()], 0))
        centres = {k: settle(cells[:, 4:6], cells[:, 3], c)[1] for k, c in centres.items()}
    return centres


def kmeans_curve(points: DataFrame, sizes: list[int], seed: int = 0) -> dict[int, np.ndarray]:
    """Settled centres for every number of clusters in ``sizes`` that ``points`` (``x, y, n``, distinct) allow.

    Steps go on until no point changes its cluster, so every centre is the mean
    of its points. A cluster that loses all of them restarts at the point that
    lies farthest from its centre.
    """
    number = points.count()
    sample = np.array(points.orderBy(F.xxhash64("x", "y"), "x", "y").limit(START_POINTS).collect(), float).reshape(-1, 3)
    if not len(sample):
        return {}
    start = starting_centres(sample[:, :2], sample[:, 2], max(sizes), seed)
    open_ = {k: (None, start[:k]) for k in sizes if k <= min(number, len(start))}
    settled = {}
    names = ["k", "cluster", "n", "x", "y", "moved", "far", "far_x", "far_y"]

    while open_:
        state = dict(open_)

        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, n = np.stack([np.asarray(c, float) for c in batch.columns[:2]], 1), np.asarray(batch.column(2), float)
                rows = []
                for k, (before, centres) in state.items() if len(x) else ():
                    mine, distance = _nearest(x, centres)
                    moved = mine != _nearest(x, before)[0] if before is not None else np.ones(len(x), bool)
                    sums = [np.bincount(mine, w, k) for w in (n, n * x[:, 0], n * x[:, 1], moved)]
                    far = distance.argmax()
                    rows += [(k, c, *s, distance[far], *x[far]) for c, s in enumerate(zip(*sums))]
                yield pa.RecordBatch.from_arrays([pa.array([float(r[i]) for r in rows]) for i in range(9)], names)

        found = points.mapInArrow(step, ", ".join(f"{c} double" for c in names)).groupBy("k", "cluster").agg(
            *[F.sum(c).alias(c) for c in names[2:6]], F.max(F.struct(*names[6:])).alias("far")).collect()
        for k in list(open_):
            rows = sorted((r for r in found if r.k == k), key=lambda r: r.cluster)
            if not any(r.moved for r in rows) and all(r.n for r in rows):
                settled[k] = open_.pop(k)[1]
            else:
                open_[k] = (open_[k][1], np.array([(r.x / r.n, r.y / r.n) if r.n else r.far[1:] for r in rows]))
    return settled


def silhouette_curve(points: DataFrame, centres: dict[int, np.ndarray], cell: float) -> dict[int, float]:
    """Mean silhouette of ``points`` (``x, y, n``) for each set of centres.

    Points of one map cell with sides ``cell`` are compared as a group at their
    mean, and within the cell by their usual spread. The cells of a map are
    limited in number, whatever the rows, and every task holds them all.
    """
    groups = points.groupBy(F.floor(F.col("x") / cell).alias("i"), F.floor(F.col("y") / cell).alias("j")).agg(
        F.sum("n").cast("double").alias("n"), *[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in ("x", "y")],
        *[(F.sum(F.col(c) * F.col(c) * F.col("n")) / F.sum("n")).alias(f"{c}2") for c in ("x", "y")]).persist()
    cells = groups.select("x", "y", "n", "x2", "y2").toArrow()
    x, y, n, x2, y2 = (np.asarray(cells.column(c)) for c in range(5))
    place = np.stack([x, y], 1)
    mine = {k: _nearest(place, c)[0] for k, c in centres.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, CELL_ROWS):
                part = np.stack([np.asarray(c) for c in whole.slice(at, CELL_ROWS).columns], 1)
                distance = np.sqrt(((part[:, None, :2] - place) ** 2).sum(2))
                spread = np.sqrt(np.maximum(part[:, 3] + part[:, 4] - part[:, 0] ** 2 - part[:, 1] ** 2, 0))
                rows = []
                for k, cluster in mine.items():
                    weights = np.zeros((len(n), k))
                    weights[np.arange(len(n)), cluster] = n
                    size, sums = weights.sum(0), distance @ weights
                    own, row = _nearest(part[:, :2], centres[k])[0], np.arange(len(part))
                    within = (sums[row, own] + part[:, 2] * spread * 1.25) / np.maximum(size[own] - 1, 1)
                    sums = np.where(size > 0, sums / np.maximum(size, 1), np.inf)
                    sums[row, own] = np.inf
                    other, most = sums.min(1), np.maximum(sums.min(1), within)
                    score = np.where((size[own] > 1) & (most > 0), (other - within) / np.where(most > 0, most, 1), 0)
                    rows.append((float(k), float((score * part[:, 2]).sum()), float(part[:, 2].sum())))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["k", "score", "n"])

    found = groups.select("x", "y", "n", "x2", "y2").mapInArrow(compare, "k double, score double, n double").groupBy("k").agg(
        (F.sum("score") / F.sum("n")).alias("s")).collect() if centres else []
    groups.unpersist()
    return {int(r.k): r.s for r in found}
