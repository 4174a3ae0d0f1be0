"""Document quality by regularised quadratic discriminant analysis.

Each document becomes a few transformed statistics of its whole text. For each
class a Gaussian is fitted with a covariance shrunk towards the diagonal of the
pooled one; a document's score is the logistic of the difference between the
two log-densities, found from Mahalanobis distances through the inverted
Cholesky factors. Statistics, fit and scores are built-in Spark expressions;
only two mean vectors and covariance matrices pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.llm.expressions import once

#: Share of each covariance replaced by the pooled diagonal, and the least variance of a statistic.
SHRINKAGE, FLOOR = 0.1, 1e-4
#: Length of the array that ``text_statistics`` gives.
STATISTICS = 10


def text_statistics(text: Column) -> Column:
    """Array of transformed statistics of a text; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    size = F.length(text)
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    # Shares get a square root, which spreads out the small ones; counts get a logarithm.
    share = lambda left: F.sqrt((size - left) / F.greatest(size, F.lit(1)))
    spaces, letters = without(r"\s+"), without(r"\p{L}+")
    words = F.length(F.regexp_replace(text, r"\S+\s*", "x"))
    return F.array(
        F.log1p(size), share(letters), share(without(r"\p{Lu}+")), share(without(r"[0-9]+")),
        share(without(r"[!?]+")), share(without(r"[#$%&*<>{}|\\^~=_+@]+")), share(without(r"[.,;:]+")),
        F.log1p(spaces / F.greatest(words, F.lit(1))), share(without(r"\n+")),
        # Words said again at once; one such word in a short text says little.
        F.sqrt((size - without(r"(?<!\S)(\S++)\s++(?=\1(?!\S))")) / (size + 100)))


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Means, inverted Cholesky factors and log-determinants of both classes, and the log prior odds."""

    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    logdets: tuple[float, float]
    log_odds: float

    def score(self, stats: Column) -> Column:
        """Probability of class 1, an expression over the array of statistics."""
        size = len(self.means[0])

        def distance(values: Column, c: int) -> Column:
            centred = [values[i] - float(self.means[c][i]) for i in range(size)]
            terms = [sum((centred[j] * float(self.factors[c][i, j]) for j in range(i + 1)), F.lit(0.0))
                     for i in range(size)]
            return sum((t * t for t in terms), F.lit(0.0))

        bias = (self.logdets[0] - self.logdets[1]) / 2 + self.log_odds
        margin = once(stats, lambda v: (distance(v, 0) - distance(v, 1)) / 2 + bias)
        return once(margin, lambda m: 1 / (1 + F.exp(-F.least(F.greatest(m, F.lit(-500.0)), F.lit(500.0)))))


def fit_discriminant(rows: DataFrame, stats: str = "stats", label: str = "label",
                     shrinkage: float = SHRINKAGE, size: int = STATISTICS) -> QuadraticDiscriminant:
    """Fit both classes on all ``rows``, in one aggregation of sums and products of their ``size`` statistics.

    Rows whose label is neither 0 nor 1 are ignored. A class without rows takes
    the mean and covariance of the other and a small prior.
    """
    products = [(i, j) for i in range(size) for j in range(i + 1)]
    sums = rows.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("c")).agg(
        F.count(F.lit(1)), *[F.sum(F.col(stats)[i]) for i in range(size)],
        *[F.sum(F.col(stats)[i] * F.col(stats)[j]) for i, j in products]).collect()
    counts, means, spreads = [0, 0], [None, None], [None, None]
    for c, n, *rest in sums:
        mean, spread = np.array(rest[:size]) / n, np.zeros((size, size))
        for (i, j), total in zip(products, rest[size:]):
            spread[i, j] = spread[j, i] = total / n - mean[i] * mean[j]
        counts[c], means[c], spreads[c] = n, mean, spread
    for c in (0, 1):
        if means[c] is None:
            other = means[1 - c] is not None
            means[c] = means[1 - c] if other else np.zeros(size)
            spreads[c] = spreads[1 - c] if other else np.eye(size)
    pooled = np.diag(sum(np.diag(s) * max(n, 1) for s, n in zip(spreads, counts)) / max(sum(counts), 1))
    factors, logdets = [], []
    for spread in spreads:
        lower = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * pooled + FLOOR * np.eye(size))
        factors.append(np.linalg.inv(lower))
        logdets.append(2 * float(np.log(np.diag(lower)).sum()))
    return QuadraticDiscriminant(tuple(means), tuple(factors), tuple(logdets),
                                 float(np.log((counts[1] + 1) / (counts[0] + 1))))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a quarter of all, by a hash of the id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Scores use nothing but the text; null and empty texts are scored as empty
    ones. ``labels`` gives ``doc_id, quality``; rows held out do not train.
    A document may have several labels or none. Columns of ``docs`` with the
    names of results are replaced.
    """
    known = labels.select("doc_id", F.col("quality").alias("label")).where(~held_out(F.col("doc_id"))).distinct()
    rows = docs.select("doc_id", text_statistics(F.col("text")).alias("stats")).join(known, "doc_id")
    return (docs.withColumn("score", fit_discriminant(rows).score(text_statistics(F.col("text"))))
            .withColumn("held_out", held_out(F.col("doc_id")))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
