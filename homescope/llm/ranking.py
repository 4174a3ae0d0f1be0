"""Ranked lexical search with hashed max-sketches.

Every document folds the impacts of its terms into a short vector: a term's
slot keeps the largest impact that falls there. The sum of a query's slots is
then never below the document's score, and one matrix product gives these
bounds for many documents and queries at once. Documents are scored exactly by
descending bound until the next bound cannot reach the best ones found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.llm.storage import stored

#: Slots of a sketch, and documents sketched at a time.
SLOTS, ROWS = 1024, 2048
#: Items, and pairs of item and term, that are searched in one pass over the documents (on average).
BLOCK_ITEMS, BLOCK_TERMS = 1000, 200_000
#: ASCII letters lower-cased; all other ASCII characters but digits part terms.
FOLD = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
NO_ID = np.iinfo(np.int64).max


def terms(text: pa.StringScalar) -> list[bytes]:
    """All terms of a text in order: runs of ASCII letters and digits and of characters beyond ASCII."""
    return text.as_buffer().to_pybytes().translate(FOLD).split() if text.is_valid else []


def _item_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, t) for i, text in zip(batch.column(0).to_pylist(), batch.column(1)) for t in set(terms(text))]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int64()),
                                              pa.array([t for _, t in found], pa.binary())], ["item_id", "term"])

    rows = items.select(F.col(item_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(split, "item_id long, term binary").distinct()


def _count_terms(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, ids, times``: all terms of each document counted, those in ``known`` one by one."""
    names = ["doc_id", "n", "ids", "times"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch, sizes, keys, times = whole.slice(at, ROWS), [], [], []
                for text in batch.column(1):
                    words = terms(text)
                    ids = np.fromiter((i for i in map(known.get, words) if i is not None), np.int32)
                    found, often = np.unique(ids, return_counts=True)
                    sizes.append(len(words))
                    keys.append(found)
                    times.append(often)
                offsets = pa.array(np.cumsum([0] + [len(k) for k in keys]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(part).astype(np.int32)))
                         for part in (keys, times)]
                found = pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names)
                yield found.filter(pa.array(np.array(sizes) > 0))

    return docs.mapInArrow(count, "doc_id long, n long, ids array<int>, times array<int>")


class _Best:
    """The ``top`` best documents of one item so far: higher scores first, then smaller ids."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:self.top]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]


def _search_block(docs: DataFrame, asked: list, top: int) -> DataFrame:
    """The best documents of a block of items, given as rows ``item_id, term``."""
    known = {term: k for k, term in enumerate(sorted({bytes(r.term) for r in asked}))}
    items = sorted({r.item_id for r in asked}, key=lambda i: (i is None, i))
    wanted = {i: [] for i in items}
    for row in asked:
        wanted[row.item_id].append(known[bytes(row.term)])
    wanted = [np.sort(np.array(wanted[i])) for i in items]

    counted = stored(_count_terms(docs, known), "term-counts")
    number, length = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = dict(counted.select(F.explode("ids").alias("id")).groupBy("id").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * number + 2) / (2 * holding.get(k, 0) + 1)))
                        for k in range(len(known))], np.int64)
    # Neighbours in the alphabet get different slots.
    slots = np.arange(len(known)) % SLOTS
    lookups = np.zeros((SLOTS, len(items)))
    for k, ids in enumerate(wanted):
        np.add.at(lookups[:, k], slots[ids], 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(top) for _ in items]
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                docs_, size = np.asarray(batch.column(0).fill_null(NO_ID)), np.asarray(batch.column(1))
                ids, times = (np.asarray(batch.column(c).flatten(), np.int64) for c in (2, 3))
                held = np.asarray(batch.column(2).value_lengths(), np.int64)
                start, row = np.cumsum(held) - held, np.repeat(np.arange(len(held)), held)
                usual = 50 + 50 * size * number // length
                impacts = weights[ids] * (1_000_000_000 * times // (1000 * times + 20 * usual[row]))
                sketch = np.zeros(len(held) * SLOTS)
                np.maximum.at(sketch, row * SLOTS + slots[ids], impacts.astype(float))
                bounds = np.ascontiguousarray((sketch.reshape(-1, SLOTS) @ lookups).T)
                for bound, mine, found in zip(bounds, wanted, best):
                    left = np.flatnonzero(bound >= found.least)
                    left = left[np.argsort(-bound[left], kind="stable")]
                    for first in range(0, len(left), top):
                        if bound[left[first]] < found.least:
                            break
                        some = left[first:first + top]
                        ends = np.cumsum(held[some])
                        place = np.arange(ends[-1]) + np.repeat(start[some] - ends + held[some], held[some])
                        match = mine[np.minimum(np.searchsorted(mine, ids[place]), len(mine) - 1)] == ids[place]
                        sums = np.append(0, np.cumsum(impacts[place] * match))
                        found.add(sums[ends] - sums[ends - held[some]], docs_[some])
        rows = [(i, d if d != NO_ID else None, s) for i, b in zip(items, best)
                for d, s in zip(b.ids.tolist(), b.scores.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)],
                                         ["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50, id_col: str = "doc_id",
                   item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of ``docs`` for the text of each item.

    A term weighs the more the fewer documents hold it, and its occurrences
    count for less in long documents. Only scores above 0 are ranked; equal
    scores follow the document's id. Rows of ``items`` that share an id are one
    item. Null and empty texts have no terms: such items get no rows, and such
    documents are neither found nor counted. Repeated documents are ranked one
    by one; one without an id comes last among equals. Other columns are not
    read. Each pass over ``docs`` serves a block of items of bounded size.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    asked = stored(_item_terms(items, item_col, text_col), "item-terms")
    pairs, number = asked.agg(F.count(F.lit(1)), F.countDistinct(F.coalesce("item_id", F.lit(-1)))).first()
    blocks = max(pairs // BLOCK_TERMS, number // BLOCK_ITEMS) + 1
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            part = _search_block(texts, rows, top)
            found = part if found is None else found.union(part)
    if found is None:
        found = asked.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))
