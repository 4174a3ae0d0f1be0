"""Stored directory pages and stored geocoder replies.

Provider names are the texts of ``span`` elements of a given class, whose
opening and closing tags are matched by depth; geocoder replies are JSON text
parsed with ``from_json`` against a declared schema.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homescope.functions import text

_SPAN = re.compile(r"<(/?)span\b([^>]*)>", re.IGNORECASE)
_CLASS = re.compile(r"""(?<![\w-])class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def span_texts(html: str, css_class: str) -> list[str]:
    """Inner markup of every span whose class list holds ``css_class``, in the order in which they open.

    Spans may lie within each other. One that is never closed reaches to the end.
    """
    found, open_ = [], []
    for tag in _SPAN.finditer(html):
        if not tag[1]:
            named = _CLASS.search(tag[2])
            mine = named is not None and css_class in (named[1] or named[2] or named[3] or "").split()
            open_.append((len(found) if mine else None, tag.end()))
            if mine:
                found.append(html[tag.end():])
        elif open_:
            place, start = open_.pop()
            if place is not None:
                found[place] = html[start:tag.start()]
    return found


def extract_span_names(pages: DataFrame, css_class: str = "app_ment") -> DataFrame:
    """``(page_id, pos, name)``: one row per span whose class list holds ``css_class``.

    ``pos`` is the 0-based order among such spans in the page. The name is the
    span's inner text with tags removed, cut before the first line break and
    trimmed; it may be empty.
    """
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(page, pos, inner) for page, html in zip(*[c.to_pylist() for c in batch.columns])
                    for pos, inner in enumerate(span_texts(html, css_class))]
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate(
                (pa.int64(), pa.int32(), pa.string()))], ["page_id", "pos", "inner"])

    found = pages.where(F.col("html").isNotNull()).select("page_id", "html").mapInArrow(
        spans, "page_id long, pos int, inner string")
    first_line = F.regexp_extract(F.regexp_replace("inner", r"<[^>]*>", ""), r"^([^\r\n]*)", 1)
    return found.select("page_id", "pos", text.strip(first_line).alias("name"))


GEOCODE_REPLY = T.StructType([
    T.StructField("found", T.LongType()),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("SEARCHVAL", T.StringType()), T.StructField("LATITUDE", T.StringType()),
        T.StructField("LONGITUDE", T.StringType()), T.StructField("POSTAL", T.StringType()),
    ]))),
])

_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _decimal(col):
    return F.when(col.rlike(_DECIMAL), col.try_cast("double"))


def parse_geocode(replies: DataFrame) -> DataFrame:
    """Add ``lat``, ``lng`` from the first result of each JSON reply (NULL when absent)."""
    parsed = F.from_json(F.col("reply"), GEOCODE_REPLY, {"mode": "PERMISSIVE"})
    first = F.try_element_at(parsed["results"], F.lit(1))
    return (replies.withColumn("_first", first)
                   .withColumn("lat", _decimal(F.col("_first.LATITUDE")))
                   .withColumn("lng", _decimal(F.col("_first.LONGITUDE")))
                   .drop("_first"))


def latest_reply(replies: DataFrame, key: Column | str) -> DataFrame:
    """One reply per key: latest ``fetched_at``, ties to the greatest reply text."""
    k = F.col(key) if isinstance(key, str) else key
    return (replies.withColumn("_k", k)
                   .groupBy("_k").agg(F.max(F.struct("fetched_at", "reply", "query")).alias("r"))
                   .select(F.col("_k"), "r.fetched_at", "r.reply", "r.query"))

