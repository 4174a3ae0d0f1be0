"""Conversations as token streams in which shared beginnings appear once.

Conversations are ordered so that those with the same first turns follow each
other, which walks the tree of their turns depth-first. Each one then adds only
the tokens it doesn't share with the one before it; for the rest it names the
intervals of the stream that its tokens may attend to.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
ROWS = 256
STREAM = ("shard int, place long, conv_id long, start long, position long, ids array<int>, "
          "loss array<struct<start: int, end: int>>, attends array<struct<start: long, end: long>>")


def escape(text: str) -> str:
    """``text`` without any ``<|``: a backslash more goes between the two characters, also where some stand already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def _turn_ids(tokenizer, turns: list[tuple[str, str]]) -> list[tuple[list[int], int, int]]:
    """For each turn its tokens, and where those of an assistant's text start and end (equal if there are none)."""
    parts = [p for role, text in turns for p in
             (START + escape(role).replace("\\n", "\\\\n").replace("\n", "\\n") + "\n", escape(text), END)]
    ids, found = [e.ids for e in tokenizer.encode_batch(parts, add_special_tokens=False)], []
    for k, (role, _) in enumerate(turns):
        head, body, end = ids[3 * k:3 * k + 3]
        learnt = len(body) if role == "assistant" else 0
        found.append((head + body + end, len(head), len(head) + learnt))
    return found


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id, turn, role, text``), in streams called shards.

    ``ids`` are the tokens it adds to its shard at ``start``; the first of them
    has position id ``position`` and each next one the following. ``attends``
    lists the intervals of the shard that hold its first ``position`` tokens,
    and ``loss`` those of ``ids`` that are an assistant's text. ``place``
    orders the rows of a shard.

    A shard is complete in itself: where a shared beginning runs across the
    border of two, both have it. Null texts and roles count as empty. Turns with
    equal numbers are ordered by role and text, and repeated rows stay. A
    conversation, which is one training example, must fit a task's memory.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    whole = turns.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), blank("role"), blank("text")).alias("t")
                         ).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    order = ["path", "conv_id"]  # the id deals out conversations that many share
    whole = (whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
             .repartitionByRange(*order).sortWithinPartitions(*order)
             .select(F.spark_partition_id().alias("shard"), F.col("conv_id").cast("long"), "turns.role", "turns.text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        path: list[tuple[str, str]] = []  # turns of the last conversation
        places: list[tuple[int, int]] = []  # and the interval that each takes
        at = place = 0
        for whole_batch in batches:
            for k in range(0, whole_batch.num_rows, ROWS):
                rows = []
                for shard, conv, roles, texts in zip(*(c.to_pylist() for c in whole_batch.slice(k, ROWS).columns)):
                    own = list(zip(roles, texts))
                    shared = next((i for i, (a, b) in enumerate(zip(path, own)) if a != b), min(len(path), len(own)))
                    path, places, start = own, places[:shared], at
                    attends: list[dict] = []
                    for a, b in places:
                        if attends and attends[-1]["end"] == a:
                            attends[-1]["end"] = b
                        else:
                            attends.append({"start": a, "end": b})
                    position, ids, loss = sum(b - a for a, b in places), [], []
                    for turn, first, last in _turn_ids(tokenizer, own[shared:]):
                        if last > first:
                            loss.append({"start": len(ids) + first, "end": len(ids) + last})
                        ids += turn
                        places.append((at, at + len(turn)))
                        at += len(turn)
                    rows.append({"shard": shard, "place": place, "conv_id": conv, "start": start, "position": position,
                                 "ids": ids, "loss": loss, "attends": attends})
                    place += 1
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return whole.mapInArrow(write, STREAM)


def _interval(kind: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct([("start", kind), ("end", kind)]))


_ARROW = pa.schema([
    ("shard", pa.int32()), ("place", pa.int64()), ("conv_id", pa.int64()), ("start", pa.int64()),
    ("position", pa.int64()), ("ids", pa.list_(pa.int32())), ("loss", _interval(pa.int32())),
    ("attends", _interval(pa.int64()))])
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)


def read_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each conversation read back from its shard.

    ``conv_id, n_turns, turns_sha256`` (of role, line feed, text, line feed for
    each turn), ``loss_chars, loss_sha256`` (of the text under the loss mask)
    and ``formatted_chars``.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    names = [f.split()[0] for f in schema.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard = _tokenizer(tokenizer_path), None
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        # The last conversation's tokens, where each lies in the shard, and the intervals that are learnt.
        ids, at, learnt = np.zeros(0, np.int32), np.zeros(0, np.int64), []
        for whole_batch in batches:
            for k in range(0, whole_batch.num_rows, ROWS):
                rows = []
                for row in whole_batch.slice(k, ROWS).to_pylist():
                    if row["shard"] != shard:
                        shard, ids, at, learnt = row["shard"], ids[:0], at[:0], []
                    seen = np.concatenate([np.arange(i["start"], i["end"]) for i in row["attends"]] or [at[:0]])
                    kept = np.searchsorted(at, seen)
                    new, n = np.array(row["ids"], np.int32), len(seen)
                    ids = np.concatenate([ids[kept], new])
                    at = np.concatenate([seen, np.arange(row["start"], row["start"] + len(new))])
                    learnt = [x for x in learnt if x[1] <= n] + [(n + x["start"], n + x["end"]) for x in row["loss"]]
                    text, *loss = tokenizer.decode_batch(
                        [ids.tolist()] + [ids[a:b].tolist() for a, b in learnt], skip_special_tokens=False)
                    turns = [(unescape(re.sub(r"\\(\\*)n", lambda m: m[1] + "n" if m[1] else "\n", role)), unescape(body))
                             for role, body in _TURN.findall(text)]
                    learnt_text = "".join(map(unescape, loss))
                    rows.append((row["conv_id"], len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                                 len(learnt_text), digest(learnt_text), len(text)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return (formatted.repartition("shard").sortWithinPartitions("shard", "place")
            .select("shard", "conv_id", "start", "position", "ids", "loss", "attends").mapInArrow(read, schema))
