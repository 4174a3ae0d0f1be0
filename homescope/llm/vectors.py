"""Exact and approximate work on embedding vectors: nearest neighbours and near-duplicates.

``nearest`` keeps balanced posting lists: vectors near a border lie in several
lists, an in-memory graph finds the lists nearest to a query, and the ratio of
their distances says how many of them to read. ``linked`` builds a navigable
graph for each shard of the vectors and asks every shard about every vector.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homescope.llm.components import connected_components
from homescope.llm.graph import NavigableGraph
from homescope.llm.storage import stored

#: Vectors that the lists are fitted on at most, vectors to a list, lists at most, and lists that hold one vector.
SAMPLE, LIST, MOST_LISTS, COPIES = 50_000, 100, 4096, 3
#: A list is read if its distance is at most this many times the nearest one's; a vector is copied into it likewise.
READ_RATIO, COPY_RATIO = 1.25, 1.08
#: Lists that a search for lists finds at first, and queries that a task answers together.
BEAM, ASKED = 64, 256
#: Copies of vectors and queries in one task of a search at most, and bundles of lists at least.
BUNDLE, QUERIES, LEAST_BUNDLES = 20_000, 20_000, 8
#: Vectors of a shard, and shards at least.
SHARD, LEAST_SHARDS = 100_000, 4
#: Vectors that one task looks up in a shard, the width of its beam at least, vectors in a recall audit, and the share
#: of their links that it must find.
LOOKED_UP, WIDTH, AUDITED, RECALL = 8192, 48, 4096, 0.999
#: Nodes found that are held at a time: the wider the beam, the fewer vectors are looked up together.
HELD = 4_000_000


def usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the distinct rows whose vector is finite and not zero, of the most frequent length."""
    whole = F.col("vector").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
                                                   ) & F.exists("vector", lambda x: x != 0)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
                       ).where(whole & F.col("id").isNotNull())
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head()
    return rows.where(F.size("vector") == (length[0] if length else 0)).distinct()


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 1))


def _centroids(sample: np.ndarray, lists: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Means of equally large parts: the largest is halved along its two farthest means until there are enough.

    Also an order of the parts in which halves of the same part lie together.
    """
    parts = [(sample, "")]
    while len(parts) < lists:
        parts.sort(key=lambda p: len(p[0]))
        part, path = parts.pop()
        if len(part) < 2:
            parts.append((part, path))
            break
        ends = part[rng.choice(len(part), 2, replace=False)]
        for _ in range(4):
            side = part @ (ends[0] - ends[1])
            order = np.argsort(side)
            low, high = part[order[:len(part) // 2]], part[order[len(part) // 2:]]
            ends = np.stack([high.mean(0), low.mean(0)])
        parts += [(low, path + "0"), (high, path + "1")]
    return np.stack([p.mean(0) for p, _ in parts]), np.argsort([path for _, path in parts])


class _Lists:
    """The posting lists' centroids in a graph. Inner products become angles by one more dimension for the norm."""

    def __init__(self, sample: np.ndarray, norm: float, lists: int):
        self.norm = norm
        centres, self.order = _centroids(self.lifted(sample), lists, np.random.default_rng(5))
        centres /= np.maximum(np.linalg.norm(centres, axis=1), 1e-12)[:, None]
        self.graph = NavigableGraph.build(centres)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors / self.norm
        return np.append(vectors, np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(1)))[:, None], axis=1)

    def near(self, unit: np.ndarray, most: int, ratio: float) -> np.ndarray:
        """For each vector the nearest lists, up to ``most``, whose distance is within ``ratio`` of the nearest's.

        The beam widens for the vectors for which even the last list found is that near.
        """
        # Even for a few lists the beam is wide, as a narrow one may miss the nearest.
        found, left, width = np.empty(len(unit), object), np.arange(len(unit)), min(len(self.graph.vectors), BEAM)
        while len(left):
            ids, near = self.graph.search(unit[left], width)
            distance = np.sqrt(np.maximum(0, 2 - 2 * near))
            within = distance <= ratio * distance[:, :1] + 1e-9
            more = within[:, -1] & (width < most)
            for i, own, sure in zip(left[~more], ids[~more], within[~more]):
                found[i] = own[sure][:most]
            left, width = left[more], min(most, 4 * width)
        return found


def _bundles(sizes: np.ndarray, order: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For each list its first bundle and how many it fills. Small lists share one with their neighbours in ``order``."""
    first, parts, at, full = np.zeros(len(sizes), np.int64), np.maximum(1, -(-sizes // room)), 0, 0
    for i in order:
        if full and full + sizes[i] > room:
            at, full = at + 1, 0
        first[i] = at
        at, full = at + parts[i] - 1, full + sizes[i]
    return first, parts


def _placed(dealt: DataFrame, order: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """The vectors and the queries of ``dealt`` as ``bundle, block, id, vector, lists``, to be searched group by group.

    A query goes to the bundles that hold its lists, with the lists there only,
    and belongs to one block. A vector goes to every block of its bundles.
    """
    sizes = np.zeros(len(order), np.int64)
    for i, size in dealt.where("NOT asks").select(F.explode("lists").alias("list")).groupBy("list").count().collect():
        sizes[i] = size
    starts, parts = _bundles(sizes, order, int(min(BUNDLE, max(LIST, sizes.sum() // LEAST_BUNDLES))))
    blocks, slice_ = dealt.where("asks").count() // QUERIES + 1, ASKED

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), slice_):  # a query may go to hundreds of bundles
                rows = batch.iloc[k:k + slice_]
                row, own = np.repeat(np.arange(len(rows)), rows["lists"].map(len)), np.concatenate(rows["lists"].to_list())
                asks = rows["asks"].to_numpy()[row]
                # A query reads all parts of a list, a vector lies in one of them.
                begin = starts[own] + np.where(asks, 0, rows["spread"].to_numpy()[row] % parts[own])
                times = np.where(asks, parts[own], 1)
                at = np.repeat(begin - np.cumsum(times) + times, times) + np.arange(times.sum())
                row, own = np.repeat(row, times), np.repeat(own, times)
                by = np.lexsort((at, row))
                row, own, at = row[by], own[by], at[by]
                new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 0))
                yield rows.iloc[row[new]][["id", "vector"]].assign(
                    bundle=at[new], lists=np.array([*np.split(own, new[1:]), None], object)[:-1])

    spread = dealt.withColumn("spread", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)))
    data, asked = (spread.where(who).mapInPandas(place, "id long, vector array<double>, bundle int, lists array<int>")
                   for who in ("NOT asks", "asks"))
    return (data.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))),
            asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(blocks)).cast("int")))


def nearest(rows: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            read_ratio: float = READ_RATIO) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row where ``is_query`` (over ``id``) the ``k`` others of largest inner product.

    Scores are inner products in double precision; ties go to the smaller id.
    Unusable vectors (see ``usable``) take no part, and repeated rows count
    once. The lists are fitted on at most ``SAMPLE`` vectors but hold them all.
    """
    spark = rows.sparkSession
    rows = stored(usable(rows, id_col, vector_col), "vectors")
    # Of equal vectors only the first k + 1 can be an answer.
    same = Window.partitionBy(F.xxhash64("vector")).orderBy("id")
    count, norm = rows.agg(F.count(F.lit(1)), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).head()
    answer = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], answer)
    sample = rows.select("vector").sample(min(1.0, 0.9 * SAMPLE / count), seed=3).limit(SAMPLE).toPandas()["vector"]
    sample = _matrix(sample if len(sample) else rows.select("vector").limit(1).toPandas()["vector"])
    lists = _Lists(sample, float(np.sqrt(norm)), int(min(MOST_LISTS, max(1, count // LIST), len(sample))))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = _matrix(batch["vector"])
            unit = matrix / np.maximum(np.linalg.norm(matrix, axis=1), 1e-300)[:, None]
            asks = batch["asks"].to_numpy()
            found = np.empty(len(batch), object)
            lifted = np.where(asks[:, None], np.append(unit, np.zeros((len(unit), 1)), axis=1), lists.lifted(matrix))
            for who, most, ratio in ((asks, len(lists.graph.vectors), read_ratio), (~asks, COPIES, COPY_RATIO)):
                for i, own in zip(np.flatnonzero(who), lists.near(lifted[who], most, ratio)):
                    found[i] = own
            yield batch.assign(lists=[f.tolist() for f in found])

    kept = rows.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1).select("id", "vector")
    both = kept.withColumn("asks", F.lit(False)).union(
        rows.where(is_query).select("id", "vector", F.lit(True)))
    dealt = stored(both.repartition(F.xxhash64("id")).mapInPandas(
        deal, "id long, vector array<double>, asks boolean, lists array<int>"), "postings")
    data, asked = _placed(dealt, lists.order)

    def by_list(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``column`` ordered by the lists they name, and where each list's begin; one more for the end."""
        places = np.repeat(np.arange(len(column)), column.map(len))
        order = np.argsort(flat := np.concatenate([*column, np.zeros(0, np.int64)]).astype(np.int64), kind="stable")
        return places[order], np.searchsorted(flat[order], np.arange(len(lists.graph.vectors) + 1))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        ids, vectors, (posts, post_ends) = left["id"].to_numpy(), _matrix(left["vector"]), by_list(left["lists"])
        for first in range(0, len(right) if len(left) else 0, ASKED):
            part = right.iloc[first:first + ASKED]
            asked, own, (readers, reader_ends) = _matrix(part["vector"]), part["id"].to_numpy(), by_list(part["lists"])
            score = np.full((len(part), len(ids)), -np.inf)
            for i in np.flatnonzero((np.diff(reader_ends) > 0) & (np.diff(post_ends) > 0)):
                who, at = readers[reader_ends[i]:reader_ends[i + 1]], posts[post_ends[i]:post_ends[i + 1]]
                score[who[:, None], at] = asked[who] @ vectors[at].T
            score[own[:, None] == ids] = -np.inf
            least = np.partition(score, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
            rounding = 1e-12 * lists.norm * np.linalg.norm(asked, axis=1)
            row, at = np.nonzero((score >= (least - rounding)[:, None]) & (score > -np.inf))
            # A sum over each row alone, so that equal vectors have equal scores wherever they lie.
            exact = (vectors[at] * asked[row]).sum(axis=1)
            order = np.lexsort((ids[at], -exact, row))
            row, at, exact = row[order], at[order], exact[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            out.append(pd.DataFrame({"query_id": own[row[best]], "vec_id": ids[at[best]], "score": exact[best]}))
        return pd.concat(out)

    found = data.groupBy("bundle", "block").cogroup(asked.groupBy("bundle", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # A vector found in several bundles has the same rank each time.
    return (found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score").distinct())


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of the links ``a``-``b`` and, for each, the least node that links lead to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        least, new = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _slices(own: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """``own`` in parts whose look-ups with beams of ``width`` find at most ``HELD`` nodes together."""
    size = max(1, HELD // width)
    return (own[k:k + size] for k in range(0, len(own), size))


def _audited_width(graph: NavigableGraph, cosine: float) -> int:
    """The width of beam that finds enough links of vectors with few links as well as of those with many.

    The last nodes are audited, as the first ones are also in the upper levels and so easier to reach.
    """
    own, width = np.arange(len(graph.vectors))[-AUDITED:], WIDTH
    true = np.concatenate([(graph.vectors[k] @ graph.vectors.T >= cosine + 1e-5).sum(1) for k in np.array_split(own, 64)]) - 1
    own, true = own[true > 0], true[true > 0]
    alike = np.log2(true).astype(int)
    while len(own) and width < len(graph.vectors):
        found = []
        for part in _slices(own, width):
            ids, near = graph.search(graph.vectors[part], width)
            found.append(((near >= cosine) & (ids != part[:, None])).sum(1))
        # A look-up with more links than its beam holds widens it by itself.
        wanted = np.minimum(true, width - 1)
        found = np.minimum(np.concatenate(found), wanted)
        if (np.bincount(alike, found) >= RECALL * np.bincount(alike, wanted)).all():
            break
        width *= 2
    return width


def linked(rows: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row: links join vectors of at least this ``cosine``.

    ``n_links`` counts the other ids linked directly; ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks the row that bears it.
    Unusable vectors (see ``usable``) link with nothing. Equal vectors are
    looked up once. A search widens its beam as long as all it found is near
    enough, and from the start by as much as its shard's audit needed.
    """
    good = stored(usable(rows, id_col, vector_col), "vectors")
    kinds = stored(good.groupBy("vector").agg(F.min("id").alias("kind"), F.count(F.lit(1)).alias("weight")), "kinds")
    count = kinds.count()
    shards, blocks = max(LEAST_SHARDS, count // SHARD + 1), count // LOOKED_UP + 1

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sample(frac=1, random_state=7)
        matrix = _matrix(part["vector"])
        graph = NavigableGraph.build(matrix / np.linalg.norm(matrix, axis=1)[:, None])
        width = _audited_width(graph, cosine)
        data = pickle.dumps((graph.to_bytes(), width, part["kind"].to_numpy(), part["weight"].to_numpy(), matrix))
        return pd.DataFrame({"shard": [part["shard"].iloc[0]], "data": [data]})

    share = lambda n, salt: F.pmod(F.xxhash64("kind", F.lit(salt)), F.lit(n)).cast("int")
    # These groups are few and small but take long. Adaptive execution would put them together, a given number it keeps.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    graphs = stored(kinds.withColumn("shard", share(shards, 1)).repartition(tasks, "shard").groupBy("shard").applyInPandas(
        build, "shard int, data binary"), "graphs")

    def look_up(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        columns = {"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64), "n": np.zeros(0, np.int64)}
        if not len(left) or not len(right):
            return pd.DataFrame(columns)
        data, width, kinds_, weights, matrix = pickle.loads(left["data"].iloc[0])
        graph, own, asked = NavigableGraph.from_bytes(data), right["kind"].to_numpy(), _matrix(right["vector"])
        unit = asked / np.linalg.norm(asked, axis=1)[:, None]
        lengths, left_, n = np.linalg.norm(matrix, axis=1), np.arange(len(own)), np.zeros(len(own), np.int64)
        nodes = roots = np.zeros(0, np.int64)
        while len(left_):
            wider = []
            for part in _slices(left_, min(width, len(matrix))):
                ids, near = graph.search(unit[part], width)
                full = (near[:, -1] >= cosine - 1e-4) & (width < len(matrix))
                row, at = np.nonzero((near >= cosine - 1e-4) & (ids >= 0) & ~full[:, None])
                a, b, sure = part[row], ids[row, at], []
                wider.append(part[full])
                for k in range(0, len(a), 100_000):
                    i, j = a[k:k + 100_000], b[k:k + 100_000]
                    exact = (asked[i] * matrix[j]).sum(1) / (np.linalg.norm(asked[i], axis=1) * lengths[j])
                    sure.append((exact >= cosine) & (own[i] != kinds_[j]))
                sure = np.concatenate([*sure, np.zeros(0, bool)])
                a, b = a[sure], b[sure]
                n += np.bincount(a, weights[b], len(own)).astype(np.int64)
                # Of a group's many links only those that hold it together are kept.
                nodes, roots = _roots(np.concatenate([nodes, own[a]]), np.concatenate([roots, kinds_[b]]))
            left_, width = np.concatenate(wider), 16 * width  # a beam that a group nearly fills may miss its last members
        return pd.concat([pd.DataFrame({"a": own, "b": own, "n": n}), pd.DataFrame({"a": nodes, "b": roots, "n": 0})])

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = kinds.select("kind", "vector", share(blocks, 2).alias("block"), every(shards).alias("shard"))
    dealt = lambda rows: rows.repartition(tasks, "shard", "block").groupBy("shard", "block")
    found = stored(dealt(graphs.withColumn("block", every(blocks))).cogroup(dealt(asked)).applyInPandas(
        look_up, "a long, b long, n long"), "links")
    links = found.groupBy(F.col("a").alias("kind")).agg(F.sum("n").alias("n"))
    roots = connected_components(found)
    least = roots.groupBy("root").agg(F.min("node").alias("least"))
    named = kinds.join(links, "kind", "left").join(
        roots.join(least, "root").select(F.col("node").alias("kind"), "least"), "kind", "left")
    known = good.join(named, "vector").groupBy("id").agg(
        F.max(F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n"), F.min(F.coalesce("least", "kind")).alias("least"))
    return (rows.select(F.col(id_col).cast("long").alias("vec_id")).join(known, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("least", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
