"""Quality rules whose verdict comes from an isolation forest.

Each document becomes a handful of rule statistics: how far it exceeds what
ordinary prose shows, 0 within that range. Trees of random splits part the range
of these; a document that few splits tell apart from all good ones is an anomaly.
Two fixed rules reject short and repetitive texts outright; for the rest,
labelled rows decide from which score on a document goes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.llm.storage import stored

#: Trees, documents that a tree is as deep for, and decimals of an anomaly score.
TREES, SIZE, DECIMALS = 200, 256, 4
#: Fewer words than this, or a larger percentage of words in repeated passages, fail the fixed rules.
LEAST_WORDS, MOST_REPEATED = 50, 50
SYMBOLS, CAPITALS, DIGITS = b"#*$%&|<>", bytes(range(65, 91)), b"0123456789"
EXCLAMATIONS = b"!?"
#: What ordinary prose may show: symbols a word, shares of repeated lines, of words in repeated passages and of
#: words said again at once, shares of capitals and digits, exclamation and question marks a word, letters a word.
TOLERATED = np.array([0.1, 0.3, 0.3, 0.1, 0.2, 0.2, 0.2, 10.0])
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", stats array<double>"


def rule_statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS`` and the statistics that the forest splits, of a text in UTF-8."""
    words = text.split()
    size = len(words)
    solid = b"".join(words)
    chars = len(solid.decode("utf-8", "replace"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often, end = Counter(windows), 0
        for k, window in enumerate(windows):
            if often[window] > 1:
                repeated += k + 3 - max(k, end)
                end = k + 3
    without = lambda kind: len(solid) - len(solid.translate(None, kind))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    same = sum(map(bytes.__eq__, words, words[1:]))
    many, letters = max(size, 1), max(chars, 1)
    counts = [size, chars, symbols, len(lines) - len(set(lines)), repeated]
    # One repeated line among a few says little.
    shown = [symbols / many, counts[3] / (len(lines) + 5), repeated / many, same / many, without(CAPITALS) / letters,
             without(DIGITS) / letters, without(EXCLAMATIONS) / many, chars / many]
    return counts, (1 - TOLERATED / np.maximum(shown, TOLERATED)).tolist()


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the counts and ``stats`` for every row of ``docs``; a null text counts as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rule_statistics(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([c[k] for c, _ in found], pa.int64()) for k in range(len(COUNTS))],
                 pa.array([s for _, s in found], pa.list_(pa.float64()))], ["doc_id", *COUNTS, "stats"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(measure, SCHEMA)


def _usual_path(size: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search among ``size`` rows."""
    size = np.maximum(np.asarray(size, float), 1)
    long = 2 * (np.log(np.maximum(size - 1, 1)) + np.euler_gamma) - 2 * (size - 1) / size
    return np.where(size > 2, long, size - 1)


@dataclass(frozen=True)
class IsolationForest:
    """Random trees as arrays by tree and node; the children of node ``i`` are ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    cuts: np.ndarray
    paths: np.ndarray
    usual: float

    @staticmethod
    def split(low: np.ndarray, high: np.ndarray, trees: int = TREES, size: int = SIZE, seed: int = 0) -> IsolationForest:
        """Trees that part the range from ``low`` to ``high`` at random, without paths yet."""
        rng, depth = np.random.default_rng(seed), int(np.ceil(np.log2(size)))
        nodes = 2 ** (depth + 1) - 1
        features, cuts = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf)
        for tree in range(trees):
            held = {0: (low, high)}
            for node in range(nodes // 2):
                if node in held and len(open_ := np.flatnonzero(held[node][1] > held[node][0])):
                    (least, most), feature = held[node], rng.choice(open_)
                    cut = rng.uniform(least[feature], most[feature])
                    features[tree, node], cuts[tree, node] = feature, cut
                    below, above = most.copy(), least.copy()
                    below[feature] = above[feature] = cut
                    held[2 * node + 1], held[2 * node + 2] = (least, below), (above, most)
        return IsolationForest(features, cuts, np.zeros((trees, nodes)), float(_usual_path(size)))

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree the leaf of every row."""
        row = np.arange(len(rows))
        for features, cuts in zip(self.features, self.cuts):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(features)))):
                node = 2 * node + 1 + (rows[row, features[node]] > cuts[node])
            yield node

    def weighed(self, counts: np.ndarray, size: int = SIZE) -> IsolationForest:
        """The forest with paths from how many good rows lie in each leaf (tree, node), as if ``size`` were in each tree.

        Only good rows count, so a large group of anomalies that are all alike does not pass for ordinary.
        """
        mass, nodes = counts * (size / counts.sum(1, keepdims=True)), counts.shape[1]
        for node in range(nodes // 2 - 1, -1, -1):
            mass[:, node] = mass[:, 2 * node + 1] + mass[:, 2 * node + 2]
        paths = np.zeros(mass.shape)
        for node in range(nodes):
            parent, level = (node - 1) // 2, int(np.log2(node + 1))
            own = level + _usual_path(mass[:, node])
            # Where fewer than two rows were left, no further split singles a row out.
            paths[:, node] = own if node == 0 else np.where(mass[:, parent] < 2, paths[:, parent], own)
        return IsolationForest(self.features, self.cuts, paths, self.usual)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores between 0 and 1: near 1 where few splits single a row out."""
        total = np.zeros(len(rows))
        for paths, leaf in zip(self.paths, self.leaves(rows)):
            total += paths[leaf]
        return np.round(2 ** -(total / len(self.paths) / max(self.usual, 1e-9)), DECIMALS)


def calibrated_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The least score that counts as an anomaly: where the shares of both classes judged right add up to the most.

    ``good`` and ``bad`` count the rows of each of the distinct, ascending ``scores``.
    """
    kept_good = np.append(0, np.cumsum(good)) / max(good.sum(), 1)
    gone_bad = 1 - np.append(0, np.cumsum(bad)) / max(bad.sum(), 1)
    best = int(np.argmax(kept_good + gone_bad))
    if best == len(scores):
        return float("inf")
    return float(scores[best] if best == 0 else (scores[best - 1] + scores[best]) / 2)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("stats").flatten()).reshape(batch.num_rows, -1)


def fit_forest(labelled: DataFrame) -> tuple[IsolationForest | None, float]:
    """The forest and threshold of all ``labelled`` rows (``stats, quality``); none without rows of both kinds.

    Only ranges, counts by leaf and counts by score reach the driver.
    """
    width = len(TOLERATED)
    ends = labelled.agg(F.min("quality"), F.max("quality"), *[
        f(F.col("stats")[k]) for f in (F.min, F.max) for k in range(width)]).head()
    if ends[0] != 0 or ends[1] != 1:
        return None, float("inf")
    forest = IsolationForest.split(np.array(ends[2:2 + width]), np.array(ends[2 + width:]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(forest.features.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                for own, leaf in zip(found, forest.leaves(_matrix(batch))):
                    own += np.bincount(leaf, minlength=len(own))
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found.ravel()[at])], ["leaf", "n"])

    counts = np.zeros(forest.features.size)
    for leaf, n in labelled.where("quality = 1").select("stats").mapInArrow(count, "leaf long, n long").groupBy("leaf").agg(
            F.sum("n")).collect():
        counts[leaf] = n
    forest = forest.weighed(counts.reshape(forest.features.shape))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(forest.score(_matrix(batch))), batch.column("quality")], ["score", "quality"])

    known = labelled.select("stats", F.col("quality").cast("int")).mapInArrow(score, "score double, quality int")
    by_score = known.groupBy("score").agg(F.sum("quality"), F.sum(1 - F.col("quality"))).orderBy("score").collect()
    return forest, calibrated_threshold(*np.array(by_score, float).T)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, its counts, ``base_failed``, ``anomaly`` (0 to 1) and ``kept`` for every row of ``docs``.

    ``labels`` gives ``doc_id, quality`` (1 good, 0 bad; anything else is
    ignored). All labelled documents that pass the fixed rules fit the forest
    and its threshold; every document is scored from its whole text. Without labelled documents of both kinds, the fixed rules
    decide alone. Null and empty texts have no words and fail those.
    """
    measured = stored(document_statistics(docs), "rule-statistics")
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long"), "quality").distinct()
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    forest, threshold = fit_forest(stored(measured.where(~failed).join(known, "doc_id").select("stats", "quality"), "labelled"))
    names = ["doc_id", *COUNTS, "anomaly"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = forest.score(_matrix(batch)) if forest else np.zeros(batch.num_rows)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names)

    scored = measured.mapInArrow(judge, SCHEMA.replace("stats array<double>", "anomaly double"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < threshold)))
