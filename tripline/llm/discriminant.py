"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a normal distribution over transformed statistics of the text. Its covariance
is shrunk towards that of both classes and towards a diagonal. A document's score comes from
the difference of the two Mahalanobis log densities, computed with Cholesky factors that are
made once per model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.common import words_of
from tripline.llm.quality_rules import let

N_STATISTICS = 9
PADDING = 120.0
SHRINK_POOLED = 0.1
SHRINK_DIAGONAL = 0.05


def statistics(text: Column) -> Column:
    """Transformed statistics of a text as array<double>; finite for null and empty texts too."""
    body = F.coalesce(text, F.lit(""))
    size = F.length(body).cast("double")

    def share(pattern: str) -> Column:
        """Square root of the share of characters, which evens out the spread of rare ones.

        Short texts count as if ``PADDING`` more characters had none, or one sign would mark them.
        """
        return F.sqrt((size - F.length(F.regexp_replace(body, pattern, ""))) / (size + PADDING))

    def of_words(words: Column) -> Column:
        n = F.size(words) + PADDING / 6
        return F.array(F.log((size + PADDING) / n), F.log(F.size(F.array_distinct(words)) + PADDING / 6) / F.log(n))

    lines = let(F.split(body, "\n"), lambda x: F.size(F.array_distinct(x)) / F.size(x))
    return F.concat(let(words_of(body), of_words), F.array(
        share("[#*$%&<>]+"), share(r"\|+"), share("!+"), share("[0-9]+"), share(r"\p{Lu}+"), share(r"[.,;:?]+"), lines))


@dataclass
class Discriminant:
    prior: float  # share of class 1
    means: np.ndarray | None = None  # by class
    factors: np.ndarray | None = None  # inverse Cholesky factor of each class covariance
    log_dets: np.ndarray | None = None

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        if self.means is None:
            return np.full(len(x), self.prior)
        logs = [-0.5 * np.square((x - m) @ f.T).sum(axis=1) - 0.5 * d
                for m, f, d in zip(self.means, self.factors, self.log_dets, strict=True)]
        margin = logs[1] - logs[0] + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit(labelled: DataFrame, features: str = "features", label: str = "label") -> Discriminant:
    """Fit to every row with label 0 or 1, from sums that Spark aggregates.

    With rows of one class only, every score is that class's share; without any it is 0.5.
    """
    width = N_STATISTICS
    pairs = [(i, j) for i in range(width) for j in range(i + 1)]
    f = F.col(features)
    rows = (labelled.where(F.col(label).isin(0, 1)).groupBy(label)
            .agg(F.count("*"), F.array(*(F.sum(f[i]) for i in range(width))),
                 F.array(*(F.sum(f[i] * f[j]) for i, j in pairs))).collect())
    sums = {r[0]: r[1:] for r in rows}
    total = sum(s[0] for s in sums.values())
    if len(sums) < 2:
        return Discriminant(0.5 if not total else float(next(iter(sums))))
    means, scatters = [], []
    for c in (0, 1):
        n, first, second = sums[c]
        mean, square = np.array(first) / n, np.zeros((width, width))
        for (i, j), s in zip(pairs, second, strict=True):
            square[i, j] = square[j, i] = s / n
        means.append(mean)
        scatters.append(square - np.outer(mean, mean))
    weights = [sums[c][0] / total for c in (0, 1)]
    pooled = sum(w * s for w, s in zip(weights, scatters, strict=True))
    factors, log_dets = [], []
    for own in scatters:
        mixed = (1 - SHRINK_POOLED) * own + SHRINK_POOLED * pooled
        mixed = (1 - SHRINK_DIAGONAL) * mixed + SHRINK_DIAGONAL * np.diag(np.diag(mixed)) + 1e-6 * np.eye(width)
        lower = np.linalg.cholesky(mixed)
        factors.append(np.linalg.inv(lower))
        log_dets.append(2 * np.log(np.diag(lower)).sum())
    return Discriminant(weights[1], np.array(means), np.array(factors), np.array(log_dets))


def with_scores(rows: DataFrame, model: Discriminant, key: str = "doc_id", features: str = "features") -> DataFrame:
    """(key, score) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))], [key, "score"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, features).mapInArrow(run, f"`{key}` {kind}, score double")
