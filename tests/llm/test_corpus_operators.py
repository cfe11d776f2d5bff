"""Each operator on small tables with NULLs, empty texts, repeats and extra
columns, against brute force where SQL cannot state the result."""

import os
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm import (
    fingerprints,
    html_text,
    mixing,
    near_duplicates,
    nearest,
    packing,
    personal_data,
    quality,
    quotations,
    token_rollup,
)

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, count long"


def _text(start, n=80):
    return " ".join(WORDS[start : start + n])


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts: a near copy (4), an exact copy (5), odd and empty ones.
    near = _text(0).split(" ")
    near[40] = "other"
    rows = [
        (1, _text(0)), (2, _text(100)), (3, _text(200)), (4, " ".join(near)), (5, _text(100).upper()),
        (6, None), (7, ""), (8, "one two"), (9, "日本語 é  \x00"), (10, "long " * 30_000),
    ]
    return spark.createDataFrame([(i, t, None if i == 3 else "en", "s" + str(i % 2), i) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_classes(docs, nothing):
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    # One changed word in 80 touches five of 76 shingles: similarity 71/81.
    assert got == {1: 1, 2: 2, 3: 3, 4: 1, 5: 2, 6: 6, 7: 6, 8: 8, 9: 9, 10: 10}
    assert near_duplicates.duplicate_classes(nothing).count() == 0


def _linked_by_brute_force(texts):
    """Smallest member of each text's class, from all pairs of texts."""
    shingles = [Counter(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    names = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (shingles[a] & shingles[b]).total() >= 0.8 * (shingles[a] | shingles[b]).total():
                old, new = max(names[a], names[b]), min(names[a], names[b])
                names = [new if name == old else name for name in names]
    return names


def test_large_buckets_lose_no_link(spark):
    # Made-up variants of one text: families too different from each other to
    # be linked, yet alike enough to share buckets.
    random = np.random.default_rng(11)

    def changed(words, n):
        # Five words apart, so that every change costs five shingles.
        places = random.choice(range(5, 145, 5), n, replace=False)
        return [f"x{random.integers(1 << 40)}" if i in places else w for i, w in enumerate(words)]

    texts = []
    for _ in range(200):
        head = changed(WORDS[:150], 2)
        texts += [" ".join(changed(head, 1)) for _ in range(2)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(rows).collect()}
    expected = _linked_by_brute_force(texts)
    assert 1 < len(set(expected)) < len(texts)
    assert [got[i] for i in range(len(texts))] == expected


def test_packing_returns_every_piece_once(docs, nothing):
    folder = os.environ["TOKENIZER_DIR"]
    rows = packing.pack_documents(docs, folder).collect()
    assert {r.doc_id for r in rows} == set(range(1, 11))
    for doc_id in range(1, 11):
        pieces = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == doc_id)
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert all(a[1] + a[2] == b[1] for a, b in zip(pieces, pieces[1:]))
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for a, b in zip(places, places[1:]):
        assert b[1] == (a[1] + a[2] if a[0] == b[0] else 0)
    assert packing.pack_documents(nothing, folder).count() == 0


def _winnowed(text):
    """Positions that plain winnowing keeps, from the hashes of all grams."""
    from zlib import crc32

    chars = re.sub(r"\s+", "", text, flags=re.ASCII)
    grams = [crc32(chars[i : i + 5].encode()) % fingerprints.PRIME for i in range(max(1, len(chars) - 4))]
    kept = []
    for end in range(1, len(grams) + 64):
        start = max(0, end - 64)
        window = list(enumerate(grams[start:end], start))
        best = min(window, key=lambda g: (g[1], -g[0]))
        if best not in kept:
            kept.append(best)
    return " ".join(f"{value}:{at}" for at, value in kept)


def test_fingerprints_equal_plain_winnowing(docs, nothing):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert set(rows) == set(texts)
    for doc_id in (1, 2, 3, 4, 5, 8, 9):
        assert rows[doc_id].fingerprint == _winnowed(texts[doc_id])
        quarter = len(texts[doc_id]) // 4
        edited = texts[doc_id][: len(texts[doc_id]) - quarter] + texts[doc_id % 10 + 1][:quarter]
        assert rows[doc_id].edited_fingerprint == _winnowed(edited)
    assert rows[6].fingerprint == "" and rows[6].near_next == 1.0 and rows[8].fingerprint != ""
    assert fingerprints.fingerprint_documents(nothing).count() == 0


def test_edited_copies_equal_plain_winnowing_of_whole_texts(spark):
    # Made-up texts of all lengths around a window, with white space anywhere.
    random = np.random.default_rng(12)
    letters = np.array(list("abcdeé日 \n\t"))
    texts = ["".join(random.choice(letters, n)) for n in [*range(0, 400, 9), 1500, 3000]]
    # Ids have gaps, and the last text comes first.
    ids = [7_000_000 * i for i in range(len(texts))]
    rows = spark.createDataFrame(list(zip(ids, texts))[::-1], "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(rows).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + texts[(i + 1) % len(texts)][:quarter]
        row = got[ids[i]]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        for found, whole in ((row.fingerprint, text), (row.edited_fingerprint, edited)):
            assert found == (_winnowed(whole) if re.sub(r"\s+", "", whole, flags=re.ASCII) else "")


def test_short_texts_share_grams_with_their_edited_copies(spark):
    texts = ["Both of them left.", "Nobody saw the old boat leave the harbour.", "今日は天気がいいですね", "Yes, sir."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = fingerprints.fingerprint_documents(rows).collect()
    assert len(got) == 4 and all(r.near_edited > 0 and r.near_next == 0 for r in got)


def test_budgets_go_to_siblings_before_ancestors(spark):
    # The source a/x/1 is short of tokens: a/x/2 takes over, b keeps its half.
    leaves = [("a", "x", "1", 10), ("a", "x", "2", 500), ("b", "y", "1", 500)]
    rows = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    even = {name: F.lit(1.0) for name in ("domain", "lang", "source")}
    got = mixing.leaf_budgets(rows, ["domain", "lang", "source"], even, 400 / 1010, 1).collect()
    assert {(r.domain, r.source): round(r.budget) for r in got} == {("a", "1"): 10, ("a", "2"): 190, ("b", "1"): 200}


def test_mix_keeps_to_its_budget(spark, nothing):
    rows = [(i, "en" if i % 3 else None, f"s{i % 2}", 10) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, tokens long")
    even = {"lang": F.lit(1.0), "source": F.lit(1.0)}
    got = mixing.select_by_budget(docs, ["lang", "source"], even, 0.5, max_epochs=2).collect()
    read = Counter()
    for r in got:
        read[r.lang, r.source] += r.epochs * r.tokens
    assert set(read) == {(lang, s) for lang in (None, "en") for s in ("s0", "s1")}
    assert all(abs(n - 750) <= 10 for n in read.values())
    empty = docs.where("false")
    assert mixing.select_by_budget(empty, ["lang", "source"], even, 0.5).count() == 0


def test_rollup_counts_a_repeated_batch_once(spark, tmp_path):
    schema = "doc_id long, source string, lang string, tokenizer string, tokens long"
    before = spark.createDataFrame([(1, "a", "en", "v1", 5), (2, "a", None, "v1", 7), (3, "b", "en", "v1", 9)], schema)
    after = spark.createDataFrame([(1, "a", "en", "v2", 6), (2, "a", None, "v1", 7), (4, "b", "en", "v1", 1)], schema)
    store = str(tmp_path / "totals")
    token_rollup.commit(store, "load", token_rollup.insertions(before))
    for _ in range(2):
        token_rollup.commit(store, "change", token_rollup.changes(before, after))
    expected = {("a", "en", "v2", 1, 6), ("a", None, "v1", 1, 7), ("b", "en", "v1", 1, 1)}
    assert {tuple(r) for r in token_rollup.totals(spark, store).collect()} == expected
    # A retry with other rows changes nothing either.
    token_rollup.commit(store, "load", token_rollup.insertions(after))
    assert {tuple(r) for r in token_rollup.totals(spark, store).collect()} == expected


def test_rollup_equals_plain_sums_over_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_rollup, "BATCHES_APART", 3)
    schema = "doc_id long, source string, lang string, tokenizer string, tokens long"
    store, random = str(tmp_path / "totals"), np.random.default_rng(2)
    assert token_rollup.totals(spark, store).count() == 0
    before = []
    for number in range(6):
        # Made-up counts: NULLs, repeated ids, an empty state in between.
        after = [
            (int(random.integers(9)), "s", [None, "en"][random.integers(2)], "v1", [None, 3, 4][random.integers(3)])
            for _ in range(0 if number == 3 else 12)
        ]
        old, new = (spark.createDataFrame(rows, schema) for rows in (before, after))
        token_rollup.commit(store, f"day {number}", token_rollup.changes(old, new))
        before = after
        expected = {}
        for _, source, lang, version, tokens in after:
            documents, total = expected.get((source, lang, version), (0, 0))
            expected[source, lang, version] = documents + 1, total + (tokens or 0)
        assert {tuple(r) for r in token_rollup.totals(spark, store).collect()} == {(*k, *v) for k, v in expected.items()}


def test_quality_scores_every_text(spark, docs, nothing):
    # Made-up junk: repeated words and shouting.
    good = [(100 + i, _text(i * 3, 50) + ".") for i in range(60)]
    bad = [(200 + i, (WORDS[i] + "!! ").upper() * 40) for i in range(60)]
    known = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = known.select("doc_id", F.when(F.col("doc_id") < 200, 1).otherwise(0).alias("quality"))
    model = quality.train(known, labels)
    scores = known.select("doc_id", quality.score(model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == (r.doc_id < 200) for r in scores]) > 0.95
    assert all(0 <= r.s <= 1 for r in docs.select(quality.score(model).alias("s")).collect())
    assert quality.train(nothing, labels) is None


def test_nearest_vectors_equal_brute_force_when_all_are_visited(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(300, 8)).round(3)
    vectors[200:260] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest(table, table.where("vec_id % 100 = 0"), visited_share=1.0).collect()
    for query in (0, 100, 200):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        expected = np.lexsort((np.arange(300), distance))[:10].tolist()
        assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == query] == expected
    assert len(got) == 30
    assert nearest.nearest(table.where("vec_id > 900"), table).count() == 0


def test_conversations_follow_quotes(spark):
    # A made-up exchange; message 4 quotes one paragraph only.
    question = "Shall we meet on Monday at noon?\n\nThe other matter can wait until next week."
    rows = [
        (1, 1, question), (2, 2, "Yes.\n> " + question.replace("\n", "\n> ")), (3, 3, None),
        (4, 4, "It cannot.\n> The other matter can wait until next week."),
        (5, 5, "Good.\n> Yes.\n>> " + question.replace("\n", "\n>> ")),
    ]
    got = quotations.conversations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.parent_id, r.depth) for r in got} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (3, None, 0), 4: (1, 1, 1), 5: (1, 2, 2),
    }
    assert {r.message_id: r.text for r in got}[5] == "Good."


def test_missing_message_is_passed_over(spark):
    # A made-up exchange of short messages; the second one is not in the archive.
    rows = [(1, 1, "Lunch?"), (3, 3, "Good.\n> Yes.\n>> Lunch?"), (4, 4, ""), (5, 5, "\n> "), (6, 6, "Fine.\n> Good.\n>> Yes.\n>>> Lunch?")]
    messages = spark.createDataFrame(rows, "message_id long, sent long, text string")
    got = {r.message_id: (r.conversation_id, r.parent_id) for r in quotations.conversations(messages).collect()}
    assert got == {1: (1, None), 3: (1, 1), 4: (4, None), 5: (5, None), 6: (1, 3)}
    assert quotations.conversations(messages.where("false")).count() == 0


def test_row_wise_operators_keep_every_row(spark, docs, nothing):
    assert personal_data.detect(docs).count() == 10 and personal_data.detect(nothing).count() == 0
    assert personal_data.mask(docs).exceptAll(docs).count() == 0
    pages = spark.createDataFrame([(1, "u", None), (1, "u", None), (2, None, "<p>a b</p>")], "page_id long, url string, html string")
    assert sorted((r.page_id, r.text, r.n_chars) for r in html_text.extract_pages(pages).collect()) == [(1, "", 0), (1, "", 0), (2, "a b", 3)]
