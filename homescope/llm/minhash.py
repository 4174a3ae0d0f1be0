"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

Under each random permutation a set keeps both its least and its greatest hash,
so a signature needs half as many permutations as one of minima only. Slices
(bands) of the signature that agree make candidates; a candidate becomes a link
only if the full shingle sets are similar enough.

Copies are first folded into one class each. The members of a band bucket are
compared inside one task, which returns only the links that hold them together,
never all pairs. A bucket too large for one task is cut into blocks; afterwards
those of its members that are not in its largest component meet all the others,
so no two members of a bucket stay uncompared unless links join them already.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.llm.components import connected_components
from homescope.llm.storage import stored

#: Permutations, and signature values to a band.
PERMUTATIONS, BAND = 60, 5
#: Shingle hashes that are compared in one go: 2 MB of them. Larger buckets are cut into blocks of this size.
BLOCK_HASHES = 1 << 18
#: Links that a task gathers before it hands them on.
_LINKS_AT_ONCE = 10_000
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(1, 2**63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, PERMUTATIONS, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run, no words are none.

    Words are lower-cased in A-Z and separated by ASCII white space.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = _mixed(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(words) - width + k + 1])
    return np.unique(runs)


def signature_bands(found: np.ndarray) -> np.ndarray:
    """Hashes of the bands of the min-max signature of a non-empty set."""
    least, most = np.empty(PERMUTATIONS, np.uint64), np.empty(PERMUTATIONS, np.uint64)
    for k in range(PERMUTATIONS):
        under = found * _FACTORS[k] + _SHIFTS[k]
        under ^= under >> np.uint64(29)
        least[k], most[k] = under.min(), under.max()
    values = np.concatenate([least, most]).reshape(-1, BAND)
    bands = np.arange(len(values), dtype=np.uint64)
    for column in values.T:
        bands = _mixed(bands * np.uint64(0x9E3779B97F4A7C15) + column)
    return bands


def _digest(found: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketches(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``id, n, kind, bands``: ``kind`` (null for an empty set) is a digest of the set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = shingles(text.as_buffer().to_pybytes() if text.is_valid else b"", width)
                rows.append((len(found), _digest(found), signature_bands(found).view(np.int64)) if len(found) else (0, None, []))
            n, kind, bands = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(kind, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n", "kind", "bands"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        sketch, "id long, n long, kind long, bands array<long>")


def _candidate_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``kind, shingles`` (sorted hashes as bytes), one row for each ``kind`` in ``wanted`` (``id, kind``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_buffer().to_pybytes() if t.is_valid else b"", width) for t in batch.column(1)]
            own = [(k, f.tobytes()) for k, f in zip(batch.column(0).to_pylist(), found) if k == _digest(f)]
            kinds, sets = zip(*own) if own else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int64()), pa.array(sets, pa.binary())], ["kind", "shingles"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = texts.join(wanted, "id").select("kind", "text").mapInArrow(cut, "kind long, shingles binary")
    return found.dropDuplicates(["kind"])  # an id may repeat, with the same text or another


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (places in ``sets``) that join all sets which chains of similar sets connect, one fewer than those have.

    Sets hold distinct values and are not empty. A search from each set that no
    link has reached yet compares its way outwards, and ends with the last one.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, found = np.unique(np.concatenate(sets), return_inverse=True)
    own, waiting, links = np.zeros(len(values), bool), np.ones(len(sets), bool), []
    for first in range(len(sets)):
        reached = [first] if waiting[first] else []
        waiting[first] = False
        while reached and waiting.any():
            at = reached.pop()
            mine = found[starts[at]:starts[at] + sizes[at]]
            own[mine] = True
            shared = np.add.reduceat(own[found], starts, dtype=np.int64)
            own[mine] = False
            near = np.flatnonzero(waiting & (100 * shared >= percent * (sizes + sizes[at] - shared))).tolist()
            waiting[near] = False
            reached += near
            links += [(at, other) for other in near]
    return links


def _links_within(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that hold together the members of each group (``group, kind``)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        batch_of = lambda links: pa.RecordBatch.from_arrays(
            [pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])
        links = []
        for _, group in groupby(rows, itemgetter(0)):
            kinds, found = zip(*((kind, np.frombuffer(data, np.uint64)) for _, kind, data in group))
            links += [(kinds[a], kinds[b]) for a, b in spanning_links(found, percent)]
            if len(links) >= _LINKS_AT_ONCE:
                yield batch_of(links)
                links = []
        yield batch_of(links)

    return (groups.join(sets, "kind").repartition("group").sortWithinPartitions("group")
            .select("group", "kind", "shingles").mapInArrow(compare, "a long, b long"))


def _blocks(hashes: str, block_hashes: int) -> Column:
    return F.ceil(F.col(hashes) / block_hashes).cast("int")


def _part(count: str) -> Column:
    """Which of ``count`` blocks of its bucket a member belongs to."""
    return F.pmod(F.xxhash64("bucket", "kind"), F.col(count)).cast("int")


def _groups_across(members: DataFrame, components: DataFrame, block_hashes: int) -> DataFrame:
    """``group, kind``: for buckets cut into blocks, what has to meet after each block was compared.

    Members outside the largest component of their bucket go with each of its
    blocks, and the blocks with each group of such members. Rows grow with the
    members times the groups that the unlinked ones fill.
    """
    rooted = members.join(components.withColumnRenamed("node", "kind"), "kind", "left").withColumn(
        "root", F.coalesce("root", "kind"))
    main = (rooted.groupBy("bucket", "root").agg(F.sum("n").alias("n"))
            .groupBy("bucket").agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.sum("n").alias("all")))
    rooted = rooted.join(main, "bucket")
    apart = rooted.where("root != main")
    shape = apart.groupBy("bucket").agg(F.sum("n").alias("apart")).select("bucket", _blocks("apart", block_hashes).alias("parts"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    sized = lambda rows: rows.join(shape, "bucket").withColumn("blocks", _blocks("all", block_hashes))
    met = sized(apart).select("bucket", "kind", _part("parts").alias("part"), every("blocks").alias("block")).union(
        sized(rooted).select("bucket", "kind", every("parts").alias("part"), _part("blocks").alias("block")))
    return met.select(F.xxhash64("bucket", "part", "block").alias("group"), "kind").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text", block_hashes: int = BLOCK_HASHES) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if ``100 * intersection >= percent * union`` of their
    sets of ``width``-word shingles; ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks the document that bears it. Null, empty
    and blank texts link with nothing. Of repeated rows each is returned with
    the same component. Rows without an id link with exact copies only and never
    name a component that has an id. Other columns are not read. ``block_hashes``
    bounds what one task compares at once and does not change the result.
    """
    sketches = stored(_sketches(docs, id_col, text_col, width), "sketches")
    kinds = sketches.where("kind IS NOT NULL").groupBy("kind").agg(
        F.min("id").alias("id"), F.min("n").alias("n"), F.min("bands").alias("bands"))
    members = kinds.where("id IS NOT NULL").select("kind", "id", "n", F.posexplode("bands").alias("band", "value")).select(
        F.xxhash64("band", "value").alias("bucket"), "kind", "id", "n")
    shared = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"), F.sum("n").alias("all"), F.min("kind").alias("first")).where("size > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    sets = stored(_candidate_sets(docs, members.select("id", "kind").distinct(), id_col, text_col, width), "sets")
    # Small buckets with the same first member mostly hold the same ones, so they are compared together.
    group = F.when(F.col("all") * (2 * PERMUTATIONS // BAND) <= block_hashes, F.col("first")).otherwise(
        F.xxhash64("bucket", _part("blocks")))
    groups = members.withColumn("blocks", _blocks("all", block_hashes)).select(group.alias("group"), "kind").distinct()
    links = stored(_links_within(groups, sets, percent), "links")
    roots = connected_components(links)
    cut = members.where(F.col("all") > block_hashes).select("bucket", "kind", "n")
    across = stored(_groups_across(cut, roots, block_hashes), "groups")
    if not across.isEmpty():
        roots = connected_components(links.union(_links_within(across, sets, percent)))
    roots = roots.withColumnRenamed("node", "kind")
    least = (kinds.select("kind", "id").join(roots, "kind").groupBy("root").agg(F.min("id").alias("least")))
    named = roots.join(least, "root").select("kind", "least")
    alone = kinds.select("kind", F.col("id").alias("own"))
    rows = sketches.select("id", "n", "kind")
    # Rows without words have no kind; in a join they would all meet under one key.
    found = (rows.where("kind IS NOT NULL").join(alone, "kind", "left").join(named, "kind", "left")
             .select("id", "n", F.coalesce("least", "own", "id").alias("component_id")))
    wordless = rows.where("kind IS NULL").select("id", "n", F.col("id").alias("component_id"))
    return (found.union(wordless).select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id")
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
