"""SentencePiece encoding that keeps, for every piece, its byte span in the original text.

The text is normalised here rather than by the library: at each position the
longest entry of the model's compiled character map is replaced, and the source
offset of every normalised byte is recorded. The library then encodes the
normalised text with a copy of the model that does no normalisation, so the
lengths of the pieces lead back through the record to the original bytes.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words kept with their pieces by each Python worker, and rows handled at a time.
WORD_CACHE, ROWS = 500_000, 256


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[at] & 127) << shift
        at, shift = at + 1, shift + 7
        if data[at - 1] < 128:
            return value, at


def _fields(data: bytes) -> Iterator[tuple[int, bytes | int, bytes]]:
    """Number, value and raw bytes of each field of a serialised protocol buffer message."""
    at = 0
    while at < len(data):
        start = at
        key, at = _varint(data, at)
        if key & 7 == 0:
            value, at = _varint(data, at)
        else:
            size, at = {1: (8, at), 5: (4, at)}.get(key & 7) or _varint(data, at)
            value, at = data[at:at + size], at + size
        yield key >> 3, value, data[start:at]


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """The replacements of a compiled character map: a double-array trie, then the strings it points to.

    A unit of the trie holds the byte that leads to it, whether a key ends
    there, and the offset that leads on.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, strings = np.frombuffer(compiled[4:4 + size], "<u4").astype(np.int64), compiled[4 + size:]
    onward = lambda unit: (unit >> 10) << ((unit & (1 << 9)) >> 6)
    found, letters = {}, np.arange(1, 256)
    at, keys = onward(units[:1]), [b""]
    while len(at):
        child = at[:, None] ^ letters
        unit = units[np.minimum(child, len(units) - 1)]
        row, letter = np.nonzero((child < len(units)) & (unit & 0x800000FF == letters))
        keys = [keys[r] + bytes([c + 1]) for r, c in zip(row.tolist(), letter.tolist())]
        unit, here = unit[row, letter], child[row, letter]
        at = here ^ onward(unit)
        for k in np.flatnonzero(unit >> 8 & 1).tolist():
            value = int(units[at[k]]) & 0x7FFFFFFF
            found[keys[k]] = strings[value:strings.index(b"\0", value)]
    return found


class _Words(dict):
    """Ids of words as native 32-bit bytes, found when first asked for."""

    def __init__(self, model, most: int):
        super().__init__()
        self.model, self.most = model, most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        self[word] = found = np.array(self.model.encode(word), np.int32).tobytes()
        return found


class PieceEncoder:
    """Encodes and decodes like the model in ``path`` (no begin or end ids, no sampling)."""

    def __init__(self, path: str):
        import sentencepiece

        with open(path, "rb") as file:
            model = file.read()
        spec = {3: 1, 4: 1, 5: 1} | {k: v for field, value, _ in _fields(model) if field == 3
                                     for k, v, _ in _fields(value)}
        self.prefix, self.squeeze, self.escape = spec[3], spec[4], spec[5]
        self.map = character_map(spec.get(2, b""))
        self.longest = max(map(len, self.map), default=0)
        self.starts = re.compile(b"[" + b"".join(re.escape(bytes([c])) for c in sorted({k[0] for k in self.map})) + b"]"
                                 if self.map else rb"(?!)")
        # The same model without a character map, dummy prefix, squeezing or escaping of spaces.
        plain = b"\x0a\x08identity\x18\x00\x20\x00\x28\x00"
        raw = b"".join(x for field, _, x in _fields(model) if field != 3) + b"\x1a" + bytes([len(plain)]) + plain
        self.model = sentencepiece.SentencePieceProcessor(model_proto=raw)
        self.original = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.sizes = np.array([1 if self.model.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        # Where no piece holds a space after another character, pieces end at words and words can be kept.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.split = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if self.by_word else r"(?s:.+)").findall
        self.words = _Words(self.model, WORD_CACHE if self.by_word else 1)

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray | None]:
        """Normalised text and, for each byte boundary of it, the offset in ``text`` (None: shifted by the prefix)."""
        if not text:
            return b"", np.zeros(1, np.int64)
        mark = SPACE.encode() if self.escape else b" "
        parts: list[tuple[bytes, int, int]] = []  # replacement, source start, source length
        at = 0
        if self.map:
            while hit := self.starts.search(text, at):
                start = hit.start()
                key = next((text[start:start + n] for n in range(min(self.longest, len(text) - start), 0, -1)
                            if text[start:start + n] in self.map), None)
                if key is None:  # go on behind this character
                    end = start + 1
                    while end < len(text) and text[end] & 0xC0 == 0x80:
                        end += 1
                    parts.append((text[at:end], at, end - at))
                    at = end
                    continue
                if start > at:
                    parts.append((text[at:start], at, start - at))
                parts.append((self.map[key], start, len(key)))
                at = start + len(key)
        parts.append((text[at:], at, len(text) - at))
        out = b"".join(p for p, _, _ in parts)
        source = np.concatenate([np.arange(s, s + n) if len(p) == n else np.full(len(p), s) for p, s, n in parts])
        source = np.append(source, len(text)).astype(np.int64)
        data = np.frombuffer(out, np.uint8)
        if self.squeeze:
            blank = data == 32
            keep = ~(blank & np.append(True, blank[:-1]))
            solid = np.flatnonzero(~blank)
            keep[(solid[-1] + 1 if len(solid) else 0):] = False
            data, source = data[keep], np.append(source[:-1][keep], len(text))
            if not len(data):
                return b"", source[-1:]
        if self.prefix:
            data, source = np.append(np.uint8(32), data), np.append(source[0], source)
        if self.escape:
            source = np.append(np.repeat(source[:-1], np.where(data == 32, len(mark), 1)), source[-1])
        return data.tobytes().replace(b" ", mark), source

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the start and end byte of each in ``text``."""
        normal, source = self.normalise(text)
        words = self.split(normal.decode("utf-8", "replace"))
        ids = np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)
        sizes, unknown = self.sizes[ids], self.model.unk_id()
        if unknown in ids:  # an unknown piece covers one character that the model lacks
            at = 0
            for k in range(len(ids)):
                if ids[k] == unknown:
                    sizes[k] = next((n for n in range(1, 4) if at + n >= len(normal) or normal[at + n] & 0xC0 != 0x80), 4)
                at += sizes[k]
        ends = np.minimum(np.cumsum(sizes), len(source) - 1)
        return ids, source[np.append(0, ends[:-1])[:len(ids)]], source[ends]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, starts, ends, decoded`` for every row of ``docs``.

    ``starts`` and ``ends`` are byte offsets in the UTF-8 text; pieces that
    come from one replacement share its source, so spans may touch or repeat.
    ``decoded`` is the model's text for the ids. Null and empty texts have no
    ids and decode to an empty text. Other columns are not read.
    """
    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model_path)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                found = [coder.encode(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column(1)]
                offsets = pa.array(np.cumsum([0] + [len(ids) for ids, _, _ in found]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(part).astype(np.int32)))
                         for part in zip(*found)]
                decoded = coder.original.decode([ids.tolist() for ids, _, _ in found])
                yield pa.RecordBatch.from_arrays([batch.column(0), *lists, pa.array(decoded, pa.string())],
                                                 ["doc_id", "ids", "starts", "ends", "decoded"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(encode, schema)
