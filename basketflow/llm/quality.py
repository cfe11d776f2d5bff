"""Text quality from document statistics.

A text is reduced to a dozen statistics.  Random Fourier features of them
approximate a Gaussian kernel, and ridge regression on those features learns
the quality label: each partition sums its part of the normal equations, and
the sums, whose size depends on the number of features alone, are solved once.
Isotonic regression on rows kept back turns the raw scores into probabilities.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.staging import staged

FOURIER_FEATURES = 400
# Width of the kernel in standard deviations of a statistic.
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
# Labelled rows that are learnt from at most, drawn by a hash of the id.
MAX_LABELLED = 200_000
# Partitions that sum normal equations, and score bands for the calibration.
PARTS = 16
BANDS = 2000
ACCEPTED_SCORE = 0.3

_CHARACTERS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#$%&*~^=+_",
    b"|<>{}[]\\/@",
    b"!?",
    b".,;:",
]


def text_statistics(text: str | None) -> list[float]:
    """Length, word and line repetition, word length and shares of kinds of
    characters; all zero for a NULL or blank text."""
    words = text.split() if text else []
    if not words:
        return [0.0] * 12
    n, data, lines = len(words), text.encode("utf-8", "replace"), text.split("\n")
    shares = [(len(data) - len(data.translate(None, kind))) / len(data) for kind in _CHARACTERS]
    return [
        math.log(len(text)),
        len(text) / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(map(eq, words, words[5:])) / n,
        len(set(lines)) / len(lines),
        *[math.sqrt(share) for share in shares],
    ]


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    # Raw scores and the calibrated probabilities at them.
    raw: np.ndarray
    calibrated: np.ndarray

    def fourier(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * math.sqrt(2 / len(self.phases))
        return np.hstack([np.ones((len(statistics), 1)), waves])

    def raw_score(self, statistics: np.ndarray) -> np.ndarray:
        return self.fourier(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_score(statistics), self.raw, self.calibrated)


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares,
    by pooling adjacent violators."""
    pools: list[list[float]] = []
    for value, count in zip(values, counts):
        pools.append([value, count, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (v1, c1, n1), (v2, c2, n2) = pools[-2:]
            pools[-2:] = [[(v1 * c1 + v2 * c2) / (c1 + c2), c1 + c2, n1 + n2]]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def train(docs: DataFrame, labels: DataFrame, seed: int = 7) -> QualityModel | None:
    """A model from the texts of ``docs`` whose ``doc_id`` has a ``quality``
    label; None if no text has one.

    At most about ``MAX_LABELLED`` rows take part.  One in five calibrates.
    """
    known = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("_label"))
    n = known.count()
    drawn = known.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < 1_000_000 * MAX_LABELLED / max(n, 1))

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.float64())), batch.column(1), batch.column(2)],
                ["statistics", "label", "calibrates"],
            )

    # The drawn labels are bounded by MAX_LABELLED.
    rows = staged(
        docs.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .select("text", "_label", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(5)) == 0)
        .mapInArrow(statistics, "statistics array<double>, label double, calibrates boolean"),
        "labelled",
    )
    width = len(text_statistics(""))
    moments = rows.agg(
        *[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)], F.count("*")
    ).first()
    if not moments[-1]:
        return None
    mean, scale = np.array(moments[:width]), np.array(moments[width:-1])
    random = np.random.default_rng(seed)
    model = QualityModel(
        mean,
        np.where(scale > 1e-9, scale, 1.0),
        random.normal(size=(width, FOURIER_FEATURES)) / KERNEL_WIDTH,
        random.uniform(0, 2 * math.pi, FOURIER_FEATURES),
        np.zeros(FOURIER_FEATURES + 1),
        np.array([0.0]),
        np.array([0.0]),
    )

    def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = FOURIER_FEATURES + 1
        products, sums = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            if len(batch):
                waves = model.fourier(np.vstack(batch["statistics"]))
                products += waves.T @ waves
                sums += waves.T @ batch["label"].to_numpy()
        yield pd.DataFrame({"part": [pickle.dumps((products, sums))]})

    parts = rows.where("NOT calibrates").coalesce(PARTS).mapInPandas(normal_equations, "part binary").collect()
    sums = [pickle.loads(row["part"]) for row in parts]
    products = sum(p for p, _ in sums) + RIDGE * moments[-1] / 1000 * np.eye(FOURIER_FEATURES + 1)
    fitted = QualityModel(**{**vars(model), "weights": np.linalg.solve(products, sum(s for _, s in sums))})

    @F.pandas_udf("double")
    def raw_score(statistics: pd.Series) -> pd.Series:
        return pd.Series(fitted.raw_score(np.vstack(statistics)) if len(statistics) else [], dtype=float)

    band = F.round(F.least(F.greatest(raw_score("statistics"), F.lit(-0.5)), F.lit(1.5)) * BANDS / 2)
    bands = (
        rows.where("calibrates").groupBy(band.alias("band")).agg(F.avg("label"), F.count("*")).orderBy("band").collect()
    )
    if not bands:
        return QualityModel(**{**vars(fitted), "raw": np.array([0.0, 1.0]), "calibrated": np.array([0.0, 1.0])})
    at, share, count = map(np.array, zip(*bands))
    return QualityModel(**{**vars(fitted), "raw": at * 2 / BANDS, "calibrated": isotonic(share, count)})


def score(model: QualityModel | None) -> Column:
    """Probability that column ``text`` is of good quality; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        rows = np.array([text_statistics(text) for text in texts]).reshape(len(texts), -1)
        return pd.Series(model.score(rows) if len(rows) else [], dtype=float)

    return probability("text")
