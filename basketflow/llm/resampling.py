"""Importance resampling towards a target distribution of texts.

A text's features are its runs of one to three words, hashed into 10,000
buckets.  A bucket gains what it weighs in the target texts over what it weighs
in the corpus, on a logarithmic scale, and a document's weight is the sum over
its features.  Adding Gumbel noise that a seed and the document's id fix, and
drawing the highest scores, samples without replacement in proportion to the
weights.

Features are counted and weighed in arrays, one pass over the texts each.  The
cutoff comes from a quantile sketch: it proposes a narrow bracket of scores,
exact counts outside prove that the cutoff lies inside or move the bracket, and
only what is left in the bracket is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.staging import staged

BUCKETS = 10_000
MIN_WORDS = 20
# Half the width of the first bracket, as a share of the rows.
MARGIN = 0.001
# Values that are listed and sorted at the end.
LISTED = 100_000

# Letters and digits stay, capitals turn small, bytes of other scripts stay, and
# all else separates words.
_LETTERS = bytes(
    ord(chr(b).lower()) if chr(b).isascii() and chr(b).isalnum() else b if b >= 0x80 else 0x20 for b in range(256)
)


def features(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the buckets of all its features."""
    words = (text or b"").translate(_LETTERS).split()
    # A checksum continues over the next word, so that no run is ever joined.
    following = [b" " + word for word in words]
    one = list(map(crc32, words))
    two = list(map(crc32, following[1:], one))
    three = list(map(crc32, following[2:], two))
    return len(words), np.array(one + two + three, dtype=np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features per bucket over all values of the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features(text.as_py())[1], minlength=BUCKETS)
        held = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    parts = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of target over corpus share per bucket; one
    more feature in each bucket keeps every share above zero."""
    s_all, t_all = int(corpus.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        dtype=np.int64,
    )


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of the Gumbel noise of a document."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def scored(docs: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n_words, buckets = features(text.as_py())
                weight = int(gain[buckets].sum())
                rows.append((n_words, len(buckets), weight, weight + noise(doc_id, seed)))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["doc_id", "n_words", "n_features", "weight", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long, score long"
    )


def value_at(rows: DataFrame, column: str, k: int) -> tuple[int, int]:
    """The ``k``-th smallest value of a BIGINT column without NULLs, counted
    from 1, and how many rows have a smaller one."""
    value = F.col(column)
    low, high, inside = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    below = 0
    while inside > LISTED and high - low >= LISTED:
        held, at = rows.where(value.between(low, high)), (k - below) / inside
        a, b = held.agg(
            F.percentile_approx(value, [max(0.0, at - MARGIN), min(1.0, at + MARGIN)], 10_000)
        ).first()[0]
        if (a, b) == (low, high):
            b = (low + high) // 2
        under, within = held.agg(F.count_if(value < a), F.count_if(value.between(a, b))).first()
        if k - below <= under:
            high, inside = a - 1, under
        elif k - below <= under + within:
            low, high, inside, below = a, b, within, below + under
        else:
            low, inside, below = b + 1, inside - under - within, below + under + within
    for found, n in rows.where(value.between(low, high)).groupBy(value).count().orderBy(value).collect():
        if below + n >= k:
            return found, below
        below += n
    raise ValueError(f"there are fewer than {k} rows")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document of ``docs``:
    those drawn towards the texts of ``target`` have a rank from 1 on, the others
    NULL.

    ``percent`` of the documents with at least ``MIN_WORDS`` words are drawn, the
    highest scores first, ties by the smaller ``doc_id`` (NULL last).  NULL texts
    have no features and weigh nothing.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    rows = staged(scored(docs, gain, seed), "scored")
    columns = ["doc_id", "n_features", "weight", "score"]
    # Smallest first, as the ids are.
    keyed = rows.withColumns({"_key": -F.col("score"), "_id": F.coalesce("doc_id", F.lit(2**63 - 1))})
    fit = keyed.where(F.col("n_words") >= MIN_WORDS)
    wanted = percent * fit.count() // 100
    if not wanted:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    cut, before = value_at(fit, "_key", wanted)
    last, _ = value_at(fit.where(F.col("_key") == cut), "_id", wanted - before)
    drawn = (F.col("n_words") >= MIN_WORDS) & (
        (F.col("_key") < cut) | ((F.col("_key") == cut) & (F.col("_id") <= last))
    )
    # Ranks count on from one range of scores to the next.
    ranges = staged(
        keyed.where(drawn).repartitionByRange("_key", "_id").withColumn("_range", F.spark_partition_id()), "drawn"
    )
    sizes = dict(ranges.groupBy("_range").count().collect())
    ahead = F.array(*[F.lit(sum(n for r, n in sizes.items() if r < i)) for i in range(max(sizes) + 1)])
    within = F.row_number().over(Window.partitionBy("_range").orderBy("_key", "_id"))
    ranked = ranges.withColumn("rank", within + F.get(ahead, F.col("_range")).cast("long"))
    # Repeated ids at the cutoff: no more than wanted are drawn.
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")
    return ranked.select(*columns, rank).unionByName(
        keyed.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
