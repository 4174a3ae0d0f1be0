"""Aligning the tokens of two tokenizers by lockstep merging.

Both tokenizers cut the same bytes, so their token ends are two rising
sequences. One NumPy state holds a pointer into each for every document of a
batch; each step moves the pointer whose token ends first, or both where the
ends meet, which cuts a group of tokens and links its members. Finished
documents leave the state. Long documents start at several meeting points at
once, so the number of steps stays small.
"""

from __future__ import annotations

import functools
import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from homescope.llm.storage import stored

#: Words kept with their ids by each Python worker, and bytes of text handled at a time (one document at least).
WORD_CACHE, BYTES = 450_000, 1_000_000
#: Tokens after which a document starts another lane, and how far on a meeting point is looked for.
LANE, REACH = 256, 16
#: At most this many id pairs, the most frequent ones, are looked up by every task itself; 17 bytes each.
FREQUENT = 1_000_000
#: A space between two other characters: no token of either tokenizer spans the place before it.
IRREGULAR, BETWEEN = re.compile(r"\s\s|^\s|\s\Z").search, re.compile(r"(?<=\S) (?=\S)").split


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenPair:
    """Ids of a text by a byte-level tokenizer (A, given a leading space) and a SentencePiece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        letters, size = byte_letters(), self.a.get_vocab_size()
        entries = [self.a.id_to_token(i) or "" for i in range(size)]
        self.bytes_a = [bytes(letters[c] for c in e) if all(c in letters for c in e) else e.encode() for e in entries]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.sizes = [np.array([len(x) for x in table], np.int64) for table in (self.bytes_a, self.bytes_b)]
        # Where no piece holds a space after another character, pieces end at words and words can be kept.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        #: Each id as text, for A followed by a comma or a bar, for B by a comma or a semicolon.
        self.written = np.array([f"{i}{mark}" for size, marks in zip(map(len, self.sizes), (",|", ",;"))
                                 for mark in marks for i in range(size)], object)
        self.ids_a: dict[str, bytes] = {}
        self.ids_b: dict[str, bytes] = {}
        self.changed: set[str] = set()

    def _learn(self, words: list[str]) -> None:
        found = zip(words, self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False),
                    self.b.encode(words, num_threads=1))
        for word, a, b in found:
            ids = a.ids
            self.ids_a[word], self.ids_b[word] = array("i", ids).tobytes(), array("i", b).tobytes()
            whole = b" " + word.encode()
            if b"".join([self.bytes_a[i] for i in ids]) != whole or b"".join([self.bytes_b[i] for i in b]) != whole:
                self.changed.add(word)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids by A and by B; none for null and empty texts and those whose tokens do not spell them."""
        cut = [[] if not t else [t] if not self.by_word else BETWEEN(t) if IRREGULAR(t) else t.split(" ") for t in texts]
        if len(self.ids_a) > WORD_CACHE:
            self.ids_a, self.ids_b, self.changed = {}, {}, set()
        missing = set().union(*cut).difference(self.ids_a)
        if missing:
            self._learn(list(missing))
        if self.changed:
            cut = [[] if not self.changed.isdisjoint(words) else words for words in cut]
        return tuple([np.frombuffer(b"".join(map(ids.__getitem__, words)), np.int32) for words in cut]
                     for ids in (self.ids_a, self.ids_b))


@functools.lru_cache(maxsize=2)
def token_pair(path_a: str, path_b: str) -> TokenPair:
    return TokenPair(path_a, path_b)


def _lane_starts(ends_a: np.ndarray, ends_b: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Tokens of A at which lanes begin: the documents' ``firsts``, and some that follow ends shared with B."""
    tried = np.arange(LANE, len(ends_a), LANE)[:, None] + np.arange(REACH)
    tried = np.minimum(tried, len(ends_a) - 1)
    met = ends_b[np.searchsorted(ends_b, ends_a[tried])] == ends_a[tried]
    row = np.flatnonzero(met.any(1))
    starts = np.union1d(firsts, tried[row, met[row].argmax(1)] + 1)
    return starts[starts < len(ends_a)]


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups and links of a batch of documents laid end to end.

    ``ends_a`` and ``ends_b`` are the byte offsets where tokens end, rising
    over the whole batch; ``firsts`` are the first tokens of A of the
    documents. Returns the groups as rows ``a_from, a_to, b_from, b_to`` in
    text order and the links as rows ``a, b`` (token places) in no set order.
    """
    if not len(ends_a):
        return np.zeros((0, 4), np.int64), np.zeros((0, 2), np.int64)
    start = _lane_starts(ends_a, ends_b, firsts)
    stop = np.append(start[1:], len(ends_a))
    a = start.copy()
    b = np.append(0, np.searchsorted(ends_b, ends_a[start[1:] - 1]) + 1)
    from_a, from_b = a.copy(), b.copy()
    groups, links = [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        a = a + (end_a <= end_b)
        b = b + (end_b <= end_a)
        cut = np.flatnonzero(end_a == end_b)
        if not len(cut):
            continue
        group = np.stack([from_a[cut], a[cut], from_b[cut], b[cut]], 1)
        groups.append(group)
        wide = group[:, 3] - group[:, 2]
        number = (group[:, 1] - group[:, 0]) * wide
        row = np.repeat(np.arange(len(cut)), number)
        step = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
        links.append(np.stack([group[row, 0] + step // wide[row], group[row, 2] + step % wide[row]], 1))
        from_a[cut], from_b[cut] = a[cut], b[cut]
        left = a < stop
        if not left.all():
            a, b, from_a, from_b, stop = a[left], b[left], from_a[left], from_b[left], stop[left]
    groups = np.concatenate(groups)
    return groups[np.argsort(groups[:, 0])], np.concatenate(links)


def align_documents(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times`` for every row of ``docs``.

    ``groups`` spells the alignment: ``a1,a2|b1;a3|b2,b3``, ids of A and B by
    group in text order. ``pairs`` holds each linked pair of ids once, as
    ``a`` in the upper and ``b`` in the lower 32 bits, and ``times`` how often it is linked. Null and empty
    texts have no tokens, nor have texts that the tokens of one side do not
    spell exactly. Other columns are not read; repeated rows are aligned one by one.
    """
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    schema = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
              "pairs array<long>, times array<int>")

    def align(ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        pair = token_pair(path_a, path_b)
        found_a, found_b = pair.encode(texts)
        n_a, n_b = (np.array([len(x) for x in found], np.int64) for found in (found_a, found_b))
        ids_a, ids_b = np.concatenate(found_a).astype(np.int64), np.concatenate(found_b).astype(np.int64)
        stop_a, stop_b = np.cumsum(n_a), np.cumsum(n_b)
        firsts = (stop_a - n_a)[n_a > 0]
        groups, links = merge_in_lockstep(np.cumsum(pair.sizes[0][ids_a]), np.cumsum(pair.sizes[1][ids_b]), firsts)
        n_groups = np.diff(np.searchsorted(groups[:, 0], np.append(0, stop_a)))

        # Each token's place when the groups are written one after another, A's tokens before B's.
        size_a, size_b = len(pair.sizes[0]), len(pair.sizes[1])
        order = np.zeros(len(ids_a) + len(ids_b), np.int64)
        wide_a, wide_b = groups[:, 1] - groups[:, 0], groups[:, 3] - groups[:, 2]
        last_a, last_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
        last_a[groups[:, 1] - 1], last_b[groups[:, 3] - 1] = True, True
        order[np.arange(len(ids_a)) + np.repeat(groups[:, 2], wide_a)] = ids_a + last_a * size_a
        order[np.arange(len(ids_b)) + np.repeat(groups[:, 1], wide_b)] = ids_b + last_b * size_b + 2 * size_a
        words, ends = pair.written[order].tolist(), (stop_a + stop_b).tolist()
        written = ["".join(words[i:j])[:-1] for i, j in zip([0, *ends], ends)]

        doc = np.searchsorted(stop_a, links[:, 0], "right")
        keys, times = np.unique((doc * size_a + ids_a[links[:, 0]]) * size_b + ids_b[links[:, 1]], return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * size_a * size_b)
        offsets, keys = pa.array(offsets, pa.int32()), keys % (size_a * size_b)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(n_a), pa.array(n_b), pa.array(n_groups.astype(np.int64)),
             pa.array(np.bincount(doc, minlength=len(texts)).astype(np.int64)), pa.array(written, pa.string()),
             pa.ListArray.from_arrays(offsets, pa.array((keys // size_b << 32) + keys % size_b)),
             pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(np.asarray(pc.binary_length(batch.column(1)).fill_null(0), np.int64)) // BYTES
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
            for first, last in zip(cuts, cuts[1:]):
                if last > first:
                    part = batch.slice(first, last - first)
                    yield align(part.column(0), part.column(1).to_pylist())

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, schema)


def weigh_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``pairs`` and ``times``.

    A pair's count is the number of rows of ``aligned`` that link it.
    ``count_sum`` adds the counts over all links of a row; ``n_best`` is the
    number of links whose count is the highest that their A id reaches (ties
    included). ``aligned`` is read twice, so pass a stored table. An empty
    table stays empty.
    """
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count(F.lit(1)).alias("n")).withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    weights = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    # Pairs with this share of all counts are at most `frequent` in number. Tasks look them up themselves, so the join
    # of the others has no key that many rows share.
    least = (counts.agg(F.sum("n")).first()[0] or 0) / frequent
    known = weights.where(F.col("n") >= least).orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(np.asarray(known.column(c)) for c in range(3)))
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    at, behind = [aligned.columns.index(c) for c in kept], [aligned.columns.index(c) for c in ("pairs", "times")]
    names = [*kept, "n_best", "count_sum", "rare", "rare_times"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            mine, times = (np.asarray(batch.column(c).flatten(), np.int64) for c in behind)
            row = np.repeat(np.arange(batch.num_rows), np.asarray(batch.column(behind[0]).value_lengths()))
            place = np.minimum(np.searchsorted(pairs, mine), len(pairs) - 1)
            found = pairs[place] == mine if len(pairs) else np.zeros(len(mine), bool)
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            for total, weight in zip(sums, (best, n)):
                np.add.at(total, row[found], times[found] * weight[place[found]])
            offsets = pa.array(np.searchsorted(row[~found], np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, at), *map(pa.array, sums),
                 *[pa.ListArray.from_arrays(offsets, pa.array(x[~found])) for x in (mine, times)]], names)

    schema = StructType([*aligned.select(kept).schema, *[StructField(c, LongType()) for c in names[-4:-2]],
                         *[StructField(c, ArrayType(LongType())) for c in names[-2:]]])
    looked = stored(aligned.mapInArrow(look_up, schema).withColumn("_row", F.monotonically_increasing_id()), "links")
    rare = looked.select("_row", F.explode(F.arrays_zip("rare", "rare_times")).alias("x"))
    rare = rare.select("_row", F.col("x.rare").alias("pair"), F.col("x.rare_times").alias("times")).join(weights, "pair")
    rare = rare.groupBy("_row").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("_best"),
                                    F.sum(F.col("times") * F.col("n")).alias("_sum"))
    whole = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return looked.join(rare, "_row", "left").select(*kept, whole("n_best", "_best"), whole("count_sum", "_sum"))
