"""Classes of near-duplicate documents.

Texts are compared as multisets of five-word shingles; a weighted Jaccard
similarity of 0.8 or more links two texts, and linked texts form a class.

1. Texts with the same words are copies; one of them stands for all.
2. Dart signatures of 125 coordinates are cut into 25 bands.  Texts that agree
   in a band share a bucket; at a similarity of 0.8 two texts share none with a
   probability below 0.0001.
3. In each bucket every text is compared with a few hubs, at first the most
   central texts, those that share most buckets with others.  The text that all
   near copies derive from is such a one.
4. The compared pairs' similarity is computed exactly from their shingles, and
   connected components of the links are the classes so far.
5. Texts of one bucket that are still of two classes may yet be linked.  They
   are grouped anew by their rarest shingles: two texts with a similarity of 0.8
   share one of the rarest fifth of each, whatever passages they have in common
   with thousands of others.
6. In these groups, too, all texts are compared with hubs, taken from the
   smallest classes.  A hub has then met its whole group and leaves it; the next
   round goes on where texts of two classes remain.  So no pair that could join
   two classes stays uncompared, and large groups of near copies cost a few
   comparisons a text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.components import connected_components
from basketflow.llm.dart_minhash import mixed, signatures
from basketflow.llm.staging import staged
from basketflow.session import bounded_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 25, 5
# Hubs of a bucket in the first round, where most pairs are similar, and in each
# later one, where few need a comparison.  Up to 1000, Spark's tasks pass on only
# the first rows of a bucket.
HUBS, LATER_HUBS = 4, 1000
# Hash slots that count how frequent shingles are; their number bounds the table.
SLOTS = 1 << 20
# Words whose signatures are computed at once.
BATCH_WORDS = 300_000


def with_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``words``: hashes of the lower-cased runs of letters and
    digits of ``text``, filled up to one shingle; empty for texts without any."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashes = docs.select("doc_id", F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    missing = F.greatest(F.lit(0), F.lit(SHINGLE_WORDS) - F.size("words"))
    filled = F.concat("words", F.array_repeat(F.lit(0).cast("long"), missing))
    empty = F.array().cast("array<bigint>")
    return hashes.select("doc_id", F.when(F.size("words") > 0, filled).otherwise(empty).alias("words"))


def _shingles(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, how often each occurs, and its text."""
    sizes = np.diff(ends, prepend=0)
    text = np.repeat(np.arange(ends.size), sizes)
    grams = np.zeros(max(words.size - SHINGLE_WORDS + 1, 0), np.uint64)
    for i in range(SHINGLE_WORDS):
        grams = mixed(grams + words[i : i + grams.size])
    whole = text[: grams.size] == text[SHINGLE_WORDS - 1 :] if grams.size else np.zeros(0, bool)
    grams, text = grams[whole], text[: grams.size][whole]
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    first = np.ones(grams.size, bool)
    first[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(first)
    return grams[starts], np.diff(starts, append=grams.size), text[starts]


def _batches(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, words and text ends of runs of rows of bounded size."""
    column = batch.column(1)
    offsets = column.offsets.to_numpy()
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BATCH_WORDS, "right")) - 1)
        words = column.values[offsets[start] : offsets[stop]].to_numpy().view(np.uint64)
        yield batch.column(0)[start:stop], words, offsets[start + 1 : stop + 1] - offsets[start]
        start = stop


def signed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``words_hash`` of the whole word sequence, and ``bands``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, words, ends in _batches(batch):
                grams, counts, text = _shingles(words, ends)
                rows = signatures(grams, counts.astype(float), text, len(ids), BANDS * BAND_ROWS)
                bands = np.zeros((len(ids), BANDS), np.uint64)
                for i in range(BAND_ROWS):
                    bands = mixed(bands + rows[:, i::BAND_ROWS])
                parts = np.split(words, ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array([blake2b(p.tobytes(), digest_size=16).digest() for p in parts], pa.binary()),
                        pa.ListArray.from_arrays(
                            np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.view(np.int64).ravel())
                        ),
                    ],
                    ["doc_id", "words_hash", "bands"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return with_words(docs).mapInArrow(sign, f"doc_id {id_type}, words_hash binary, bands array<bigint>")


def counted_shingles(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``shingles``: 32-bit hashes, one per occurrence, so that
    set operations on them count repeated shingles."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, words, ends in _batches(batch):
                grams, counts, text = _shingles(words, ends)
                turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                hashes = mixed(np.repeat(grams, counts) + turn.astype(np.uint64)) >> np.uint64(32)
                sizes = np.bincount(text, counts, minlength=len(ids)).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                    pa.array(hashes.astype(np.uint32).view(np.int32)),
                )
                yield pa.RecordBatch.from_arrays([ids, lists], ["doc_id", "shingles"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return with_words(docs).mapInArrow(shingle, f"doc_id {id_type}, shingles array<int>")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``bucket, doc_id, size`` for each bucket of two texts or more."""
    rows = texts.select("doc_id", F.posexplode("bands")).select(F.xxhash64("pos", "col").alias("bucket"), "doc_id")
    return rows.join(rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket")


def first_of_buckets(members: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` texts of every bucket, its hubs; their columns but for the
    bucket are called ``hub_...``."""
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(*order))
    hubs = members.withColumn("_place", place).where(F.col("_place") <= n)
    return hubs.select("bucket", *[F.col(c).alias(f"hub_{c}") for c in members.columns if c != "bucket"])


def pairs_with_hubs(members: DataFrame, hubs: DataFrame, possible: Column | None = None) -> DataFrame:
    """Pairs ``a, b`` of a text and a hub of its bucket that are of two classes,
    without those that are not ``possible``."""
    return (
        members.join(hubs, "bucket")
        .where("class <> hub_class")
        .where(F.lit(True) if possible is None else possible)
        .select(F.least("doc_id", "hub_doc_id").alias("a"), F.greatest("doc_id", "hub_doc_id").alias("b"))
        .distinct()
    )


def of_mixed_classes(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members whose bucket has texts of more than one class,
    with the text's ``class``, the ``size`` of the bucket and the text's ``peers``,
    those of its own class."""
    named = members.join(classes, F.col("doc_id") == F.col("node"), "left").select(
        members["*"], F.coalesce("component", "doc_id").alias("class")
    )
    peers = named.groupBy("bucket", "class").agg(F.count("*").alias("peers"))
    sizes = peers.groupBy("bucket").agg(F.sum("peers").alias("size"), F.count("*").alias("_classes"))
    mixed = peers.join(sizes.where("_classes > 1").drop("_classes"), "bucket")
    return named.join(mixed, ["bucket", "class"])


def unmet(members: DataFrame, hubs: DataFrame, n: int) -> DataFrame:
    """The members without the ``n`` hubs of each bucket."""
    met = hubs.select("bucket", F.col("hub_doc_id").alias("doc_id"))
    # One text left alone has met all others.
    rest = members.where(F.col("size") > n + 1).join(met, ["bucket", "doc_id"], "left_anti")
    return rest.drop("class", "size", "peers")


def shingle_frequencies(shingles: DataFrame) -> np.ndarray:
    """Occurrences of the shingles of each hash slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS, np.int64)
        for batch in batches:
            seen += np.bincount(batch.column(0).flatten().to_numpy().view(np.uint32) % SLOTS, minlength=SLOTS)
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots])], ["slot", "seen"])

    counted = shingles.select("shingles").mapInArrow(count, "slot long, seen long")
    slots, seen = counted.groupBy("slot").agg(F.sum("seen")).toArrow().columns
    frequencies = np.zeros(SLOTS, np.int32)
    frequencies[slots.to_numpy()] = np.minimum(seen.to_numpy(), np.iinfo(np.int32).max)
    return frequencies


def rare_shingle_buckets(shingles: DataFrame) -> DataFrame:
    """``bucket, doc_id`` for the rarest shingles of each text: so many that two
    texts with a similarity of ``SIMILARITY`` share at least one.

    ``length`` counts the text's shingles, ``left`` those that are not rarer than
    the bucket's.
    """
    frequencies = shingle_frequencies(shingles)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.zeros((4, 0), np.int64)]
            for i, text in enumerate(batch.column(1)):
                own = text.values.to_numpy().view(np.uint32)
                seen = frequencies[own % SLOTS]
                # All texts order their shingles alike, by frequency and hash.
                first = np.lexsort((own, seen))[: own.size - math.ceil(SIMILARITY * own.size - 1e-6) + 1]
                shared = np.flatnonzero(seen[first] > 1)
                buckets, at = np.unique(own[first[shared]], return_index=True)
                fixed = np.ones_like(at)
                rows.append(np.stack([buckets.astype(np.int64), i * fixed, own.size * fixed, own.size - shared[at]]))
            bucket, row, length, left = map(pa.array, np.concatenate(rows, axis=1))
            ids = batch.column(0).take(row)
            yield pa.RecordBatch.from_arrays([bucket, ids, length, left], ["bucket", "doc_id", "length", "left"])

    id_type = shingles.schema["doc_id"].dataType.simpleString()
    schema = f"bucket long, doc_id {id_type}, length long, left long"
    return shingles.select("doc_id", "shingles").mapInArrow(rarest, schema)


def enough_left() -> Column:
    """Whether a text and a hub can be similar if the bucket's shingle is the
    rarest that they share: all that they share is then left in both."""
    needed = SIMILARITY / (1 + SIMILARITY) * (F.col("length") + F.col("hub_length"))
    return F.least("left", "hub_left") >= needed - 1e-6


def similar_pairs(shingles: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose texts have a similarity of at least ``SIMILARITY``."""
    left = shingles.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_left"))
    right = shingles.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_right"))
    sizes = F.size("_left") + F.size("_right")
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .withColumn("_common", F.size(F.array_intersect("_left", "_right")))
        .where(F.col("_common") >= SIMILARITY * (sizes - F.col("_common")))
        .select("a", "b")
    )


def linked_classes(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``node, component`` for every one of ``texts`` that is similar to another."""
    members = staged(shared_buckets(texts).withColumn("class", F.col("doc_id")), "buckets")
    compared = bounded_broadcast(members.select("doc_id").distinct())
    shingles = staged(counted_shingles(docs.join(compared, "doc_id", "left_semi")), "shingles")
    central = members.groupBy("doc_id").agg(F.sum("size").alias("_mates"))
    hubs = staged(first_of_buckets(members.join(central, "doc_id"), [F.desc("_mates"), F.col("doc_id")], HUBS), "hubs")
    classes = connected_components(similar_pairs(shingles, staged(pairs_with_hubs(members, hubs), "pairs")))

    open_texts = staged(of_mixed_classes(unmet(members, hubs, HUBS), classes).select("doc_id").distinct(), "open")
    if open_texts.isEmpty():
        return classes
    rare = staged(rare_shingle_buckets(shingles.join(open_texts, "doc_id", "left_semi")), "rare")
    members = staged(of_mixed_classes(rare, classes), "members")
    while not members.isEmpty():
        hubs = staged(first_of_buckets(members, [F.col("peers"), F.col("doc_id")], LATER_HUBS), "hubs")
        pairs = staged(pairs_with_hubs(members, hubs, enough_left()), "pairs")
        found = staged(similar_pairs(shingles, pairs), "found")
        if not found.isEmpty():
            known = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
            classes = connected_components(found.unionByName(known))
        if members.where(F.col("size") > LATER_HUBS + 1).isEmpty():
            break
        members = staged(of_mixed_classes(unmet(members, hubs, LATER_HUBS), classes), "members")
    return classes


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every document; a class is named by its
    smallest ``doc_id``, and a document without near copies is its own class.

    NULL, empty and wordless texts are copies of each other.  Texts of fewer
    than five words are one shingle.  ``doc_id`` must be unique; other columns
    are ignored.
    """
    rows = staged(signed(docs), "signatures")
    texts = staged(
        rows.groupBy("words_hash").agg(F.min(F.struct("doc_id", "bands")).alias("_first")).select("words_hash", "_first.*"),
        "texts",
    )
    named = texts.join(linked_classes(docs, texts), F.col("doc_id") == F.col("node"), "left").select(
        "words_hash", F.coalesce("component", "doc_id").alias("class_id")
    )
    return rows.select("doc_id", "words_hash").join(named, "words_hash").select("doc_id", "class_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id."""
    classes = staged(duplicate_classes(docs), "classes")
    surplus = classes.where("doc_id <> class_id").select("doc_id")
    return docs.join(bounded_broadcast(surplus), "doc_id", "left_anti").select(docs.columns)
