"""Packing tokenised documents into fixed-length sequences by minimum bin slack.

Only the number of pieces of each length decides how full the sequences get, so
the packer plans on that histogram (at most ``capacity`` rows, whatever the
input) and then deals the pieces out to the planned places.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.llm.storage import stored

#: Words kept with their ids by each Python worker, and rows handled at a time.
WORD_CACHE, ROWS = 800_000, 512
#: Marks that close a word.
CLOSING = ".,;:!?*#$%&"
#: Pieces of one length that one task may number.
NUMBERED = 500_000


class _Words(dict):
    """Token ids of words without white space, as little-endian bytes, found when first asked for.

    White space always separates tokens in this kind of tokenizer, so a text's
    ids are those of its words in turn.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        stem = text.rstrip(CLOSING)
        if stem.isascii() and stem.isalpha() and stem.lower() != text:
            # Punctuation after a letter is a token of its own, and the tokenizer lower-cases.
            found = self[stem.lower().encode()] + (self[word[len(stem):]] if len(stem) < len(text) else b"")
        elif stem.isascii() and stem.isalpha():
            found = np.array([t.id for t in self.tokenizer.model.tokenize(stem)], "<u4").tobytes()
        else:
            found = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= WORD_CACHE:
            self.clear()
        self[word] = found
        return found


@functools.lru_cache(maxsize=2)
def _words(path: str) -> _Words:
    return _Words(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document's token ids into pieces of at most ``capacity``.

    Columns: ``doc_id, piece, start, length, ids_crc32``. Each document is
    closed by ``end_id``, so null and empty texts give one piece of one token.
    Only documents longer than ``capacity`` are cut. Other input columns are
    not read; repeated rows give repeated pieces.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _words(tokenizer_path).__getitem__
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch, rows = whole.slice(at, ROWS), []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                    ids = b"".join(map(ids_of, words)) + end
                    rows += [(doc, k, i // 4, len(p := ids[i:i + step]) // 4, zlib.crc32(p))
                             for k, i in enumerate(range(0, len(ids), step))]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], columns)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(cut, schema)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length fill ``room`` best, none used more often than ``counts`` has it.

    Bit ``s`` of ``reach`` says that some combination sums to ``s``. Longer
    lengths come first, which saves the short ones for later gaps.
    """
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, share = min(counts[length], room // length), 1
        while left and not reach >> room:
            take = min(share, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & mask
            left, share = left - take, share * 2
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= length * take
    return used


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: ``(length, from_rank, each, first_sequence, offset)``, by length and rank.

    The longest piece left opens a sequence and ``fullest`` fills the rest; the
    same filling is repeated for as long as the counts allow. The places of a
    row hold pieces of that length from ``from_rank`` on, ``each`` to a
    sequence, up to the next row's rank.
    """
    counts, used, places, sequence = dict(histogram), dict.fromkeys(histogram, 0), [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        filling = fullest({k: v for k, v in counts.items() if v}, capacity - longest)
        counts[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        repeats, offset = min(counts[k] // v for k, v in filling.items()), 0
        for length, each in sorted(filling.items(), reverse=True):
            places.append((length, used[length], each, sequence, offset))
            offset += length * each
            used[length] += each * repeats
            counts[length] -= each * repeats
            if not counts[length]:
                del counts[length]
        sequence += repeats
    return sorted(places)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``capacity``, gapless from 0.

    ``pieces`` needs ``doc_id, piece, length``; other columns are kept. Lengths
    must lie between 1 and ``capacity``. ``pieces`` is read several times, so
    pass a stored table. An empty table stays empty.
    """
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    places = np.array(plan_sequences(histogram, capacity), np.int64).reshape(-1, 5)
    # Pieces of a length are numbered in slices, so that one frequent length is many tasks' work.
    slices = max(histogram.values(), default=0) // NUMBERED + 1
    cut = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("length", "_slice").count().select(
        "length", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    ranked = cut.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_slice").orderBy("doc_id", "piece"))).join(starts, ["length", "_slice"])
    ranked = ranked.select(*pieces.columns, (F.col("_first") + F.col("_rank") - 1).alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset"))
    at = ranked.columns.index("length")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.asarray(batch.column(at), np.int64)
            rank = np.asarray(batch.column(batch.num_columns - 2), np.int64)
            first = np.searchsorted(places[:, 0], length, "left")
            last = np.searchsorted(places[:, 0], length, "right")
            while (open_ := last - first > 1).any():  # the last place of the length that starts at or before the rank
                middle = (first + last) // 2
                low = places[np.minimum(middle, len(places) - 1), 1] <= rank
                first, last = np.where(open_ & low, middle, first), np.where(open_ & ~low, middle, last)
            _, start, each, sequence, offset = places[first].T
            done = [sequence + (rank - start) // each, offset + (rank - start) % each * length]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *map(pa.array, done)], batch.schema.names)

    return ranked.mapInArrow(place, ranked.schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise, cut and pack whole documents: the pieces with their ``sequence_id`` and ``offset``."""
    return pack(stored(token_pieces(docs, tokenizer_path, capacity, end_id), "pieces"), capacity)
