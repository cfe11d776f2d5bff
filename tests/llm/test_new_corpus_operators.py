"""Exact duplicates, importance resampling and clustering against plain
recomputation over small made-up rows."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm import centroids, digest_index, resampling

DOCS = "doc_id long, text string, lang string, count long, digest string, row long"


def _docs(spark, rows):
    # Extra columns have the names of columns that the operators add.
    return spark.createDataFrame([(i, t, None, 7, "x", 1) for i, t in rows], DOCS)


@pytest.fixture
def index(spark, tmp_path):
    name = "test_index_" + tmp_path.name.replace("-", "_")
    digest_index.open_index(spark, name, str(tmp_path / "index"), buckets=4)
    yield name
    spark.sql(f"DROP TABLE {name}")


TEXTS = [
    (5, "one  two"), (3, "one\t\ntwo"), (9, "one two "), (4, None), (2, ""), (8, " "), (7, "é" * 200_000),
    (6, "é" * 200_000), (1, "ONE two"), (10, "one two"), (11, "one two"), (11, "one two"),
]


def test_equal_texts_stay_once(spark, index):
    digests = digest_index.text_digests(_docs(spark, TEXTS))
    digest_index.append_new(digests, index)
    got = digest_index.members(digests, index).collect()
    groups = {}
    for doc_id, text in TEXTS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    expected = Counter(
        (i, min(ids), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sorted(r.doc_id for r in got if r.kept) == sorted(min(ids) for ids in groups.values())


def test_later_arrivals_meet_the_index(spark, index):
    first = digest_index.text_digests(_docs(spark, [(20, "a"), (21, "b")]))
    later = digest_index.text_digests(_docs(spark, [(1, "a"), (2, "c"), (3, "c"), (None, "d"), (None, "c")]))
    for arrivals in (first, later, later, first):
        digest_index.append_new(arrivals, index)
    assert spark.table(index).count() == 4
    got = {(r.doc_id, r.text_sha256): (r.keep_id, r.kept) for r in digest_index.members(later, index).collect()}
    sha = {t: hashlib.sha256(t.encode()).hexdigest() for t in "acd"}
    assert got == {
        (1, sha["a"]): (20, False), (2, sha["c"]): (2, True), (3, sha["c"]): (2, False),
        (None, sha["c"]): (2, False), (None, sha["d"]): (None, True),
    }


def test_rows_that_repeat_id_and_text_stay_once(spark, index):
    digests = digest_index.text_digests(_docs(spark, [(1, "a"), (1, "a"), (2, "a")]))
    digest_index.append_new(digests, index)
    assert [r.kept for r in digest_index.members(digests, index).collect()].count(True) == 1


def test_anti_join_leaves_the_index_in_its_buckets(spark, index):
    digests = digest_index.text_digests(_docs(spark, TEXTS))
    known = spark.table(index).select("digest").hint("merge")
    plan = digests.join(known, "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_empty_table_has_no_copies(spark, index):
    digests = digest_index.text_digests(_docs(spark, []))
    digest_index.append_new(digests, index)
    assert digest_index.members(digests, index).count() == 0


def _plain_features(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def _plain_resample(docs, target, percent):
    own = {i: _plain_features(text) for i, text in docs}
    s, t = Counter(), Counter()
    for _, buckets in own.values():
        s.update(buckets)
    for text in target:
        t.update(_plain_features(text)[1])
    scores = {}
    for i, (_, buckets) in own.items():
        weight = sum(
            math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
            for b in buckets
        )
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    fit = sorted((i for i in own if own[i][0] >= 20), key=lambda i: (-scores[i][1], i))
    rank = {i: r for r, i in enumerate(fit[: percent * len(fit) // 100], 1)}
    return {(i, len(own[i][1]), *scores[i], rank.get(i)) for i in own}


def test_resampling_equals_plain_recomputation(spark):
    random = np.random.default_rng(5)
    words = ["Tree", "sea", "été", "日本", "x1", "don't", "STONE", "a-b", "wind", "cloud"]
    docs = [(i, " ".join(random.choice(words, random.integers(1, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "!?"), (303, "long " * 50_000)]
    target = ["Sea wind, sea cloud.", None, "tree tree"]
    corpus, wanted = _docs(spark, docs), spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(corpus, wanted, percent=20)
    assert {tuple(r) for r in got.collect()} == _plain_resample(docs, target, 20)
    assert resampling.resample(corpus.where("false"), wanted).count() == 0
    assert resampling.resample(corpus.where("doc_id > 300"), wanted.where("false")).where("rank > 0").count() == 0


def test_repeated_ids_draw_no_more_than_wanted(spark):
    docs = _docs(spark, [(i // 3, "word " * 30) for i in range(100)])
    got = resampling.resample(docs, docs.limit(0), percent=10).collect()
    assert len(got) == 100 and sorted(r.rank for r in got if r.rank) == list(range(1, 11))


@pytest.mark.parametrize("spread", [3, 10**9])
def test_cutoff_is_found_through_brackets(spark, monkeypatch, spread):
    monkeypatch.setattr(resampling, "LISTED", 4)
    random = np.random.default_rng(6)
    # Most values lie at the two ends, with many ties.
    values = [*random.integers(0, spread, 500).tolist(), *[0] * 200, *[spread * 2] * 300]
    rows = spark.createDataFrame([(v,) for v in values], "v long").repartition(3).cache()
    for k in (1, 150, 650, 701, 1000):
        found = sorted(values)[k - 1]
        assert resampling.value_at(rows, "v", k) == (found, sum(v < found for v in values))


def _plain_clusters(vectors, k, rounds):
    order = sorted(vectors, key=lambda v: hashlib.sha256(f"3:{v[0]}".encode()).hexdigest())
    points = [[math.floor(1024 * x) for x in v] for _, v in vectors]
    centres = [[math.floor(1024 * x) for x in v] for _, v in order[:k]]

    def near(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for p in points:
            groups.setdefault(near(p)[1], []).append(p)
        centres = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centres)]
    final = [near(p) for p in points]
    inertia = Counter()
    for distance, n in final:
        inertia[n] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {
        (i, n, distance, inertia[n], inertia.total(), digest[n]) for (i, _), (distance, n) in zip(vectors, final)
    }


def test_clusters_equal_plain_recomputation(spark):
    random = np.random.default_rng(8)
    middles = random.normal(size=(5, 6)) * 4
    vectors = [(i, (middles[i % 5] + random.normal(size=6)).astype("float32").tolist()) for i in range(200)]
    # Repeated vectors and ties between centroids.
    vectors += [(200 + i, vectors[0][1]) for i in range(20)] + [(230 + i, [float(i % 2)] * 6) for i in range(20)]
    odd = [(900, None), (901, [1.0] * 5), (902, [float("nan")] * 6), (903, [1.0, None] * 3), (904, [1e30] * 6), (905, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors + odd], "vec_id long, embedding array<float>, cluster int")
    got = centroids.cluster(table, k=7, rounds=4, length=6)
    assert {tuple(r) for r in got.collect()} == _plain_clusters(vectors, 7, 4)
    assert centroids.cluster(table.where("vec_id >= 900"), length=6).count() == 0
    same = table.where("vec_id BETWEEN 200 AND 210")
    assert {(r.cluster, r.distance) for r in centroids.cluster(same, length=6).collect()} == {(0, 0)}


def test_bounds_spare_most_distances_of_grouped_vectors():
    random = np.random.default_rng(9)
    middles = random.integers(-4000, 4000, size=(8, 64))
    vectors = middles[random.integers(0, 8, 4000)] + random.integers(-60, 60, size=(4000, 64))
    pivots = centroids.pivot_pairs(vectors[:64])
    far = np.stack([np.sqrt(centroids.squared(vectors, p)) for p in pivots.reshape(-1, 64)], axis=1)
    clusters = centroids.Clusters(middles, pivots)
    near, distance, computed = clusters.nearest(vectors, far)
    plain = centroids.squared(vectors[:, None], middles[None])
    assert (near == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()
    assert (clusters.bounds(far) <= np.sqrt(plain)).all()
    assert computed < 0.4 * plain.size
