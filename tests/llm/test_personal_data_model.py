"""The word-shape model on lines unlike those it was trained on, and its
decoder against trying every labelling."""

import itertools
import time

import numpy as np

from basketflow.llm import personal_data
from basketflow.llm.crf import ChainModel

# Made-up lines of other forms than the training lines; personal data stands in double brackets.
KEPT_BACK = """
my new cell is [[(917) 555-0182]] , text me
ring [[212-555-0147]] and ask for Ann
Card no. [[4929 1234 5678 1235]] did not go through
she mailed [[6011000990139423]] to everyone
aws_secret_access_key = [[wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY]]
stripe.api_key = "[[tk_live_4eC39HqLyjWDarjtT1zdp7dc]]"
login with user bob and password: [[swordfishing]]
DB_PASSWORD=[[hunter22]] ./run.sh
client_secret : "[[q8fJ2kLm90aZxCvBnM12QwErTy]]"
auth token = "[[d41d8cd98f00b204e9800998ecf8427e]]" expires soon
My SSN is [[219-09-9999]].
new passport [[K12345678]] was issued
send it to IBAN [[DE89 3704 0044 0532 0130 00]] please
[[GB29NWBK60161331926819]] is our account
fixed in commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b yesterday
the md5 checksum d41d8cd98f00b204e9800998ecf8427e matches
ISBN 978-3-16-148410-0 is out of print
The secret is to keep calm and the key to success is patience.
In 2012 there were 1,250,000 people and 3,412 dogs
Open Monday to Friday from 9:00 to 17:30, closed on 24/12/2021
He took no account of the security of the bank.
for i in range(100): total = total + values[i]
Chapter 12 starts on page 345 and ends on page 371.
"""


def test_kept_back_lines_are_labelled():
    texts, truth = [], []
    for line in KEPT_BACK.strip().splitlines():
        parts = line.replace("]]", "[[").split("[[")
        ends = np.cumsum([len(p) for p in parts]).tolist()
        texts.append("".join(parts))
        truth.append({(ends[i - 1], ends[i]) for i in range(1, len(parts), 2)})
    got = [{(a, b) for _, a, b in base + more} for base, more in personal_data.find_spans(texts, personal_data.train_model())]
    right = sum(len(a & b) for a, b in zip(got, truth))
    assert right >= 0.85 * sum(map(len, truth)), [t for t, a, b in zip(texts, got, truth) if a != b]
    assert right >= 0.9 * sum(map(len, got)), [t for t, a, b in zip(texts, got, truth) if a - b]


def test_decoder_finds_the_best_of_all_labellings():
    random = np.random.default_rng(4)
    model = ChainModel(random.normal(size=(9, 3)), random.normal(size=(3, 3)))
    lengths = np.array([3, 1, 5, 2, 5])
    words = np.stack([random.integers(0, 4, lengths.sum()), random.integers(4, 9, lengths.sum())], axis=1)
    expected, start = [], 0
    for n in lengths:
        scores = model.emission[words[start : start + n]].sum(axis=1)

        def worth(labels, scores=scores):
            steps = sum(model.transition[a, b] for a, b in itertools.pairwise(labels))
            return steps + sum(scores[i, label] for i, label in enumerate(labels))

        expected += max(itertools.product(range(3), repeat=int(n)), key=worth)
        start += n
    assert model.decode(words, lengths).tolist() == expected
    assert model.decode(np.zeros((0, 2), int), np.zeros(0, int)).tolist() == []


def test_lines_without_a_chance_are_not_decoded():
    # Made-up lines; the second one holds an invented password.
    lines = ["the cat sat on the mat, and the mice ran away.", "password: xkcdhorse", "a", "it is: so", "call me at 555-010-9999"]
    words = [line.split() for line in lines]
    shapes, lengths = personal_data.word_shapes(sum(words, [])), np.array(list(map(len, words)))
    model, decoded = personal_data.train_model(), []

    class Watched(ChainModel):
        def decode(self, words, lengths):
            decoded.extend(lengths)
            return super().decode(words, lengths)

    got = personal_data.label_words(shapes, lengths, Watched(model.emission, model.transition))
    assert got.tolist() == model.decode(personal_data.features(shapes, lengths), lengths).tolist()
    assert len(words[0]) not in decoded and {2, 4} <= set(decoded)


def test_no_chance_means_the_first_label_throughout():
    random = np.random.default_rng(5)
    skipped = 0
    for _ in range(300):
        model = ChainModel(random.normal(size=(6, 3)) + [3, 0, 0], random.normal(size=(3, 3)))
        words, gains = random.integers(0, 6, (random.integers(1, 7), 1)), model.gains()
        if (gains[words[:, 0]] + gains[-1] < 0).all():
            skipped += 1
            assert not model.decode(words, np.array([len(words)])).any()
    assert skipped > 20


def test_odd_words_take_no_longer_than_others():
    words = ["_" * 39, "a_" * 19, "-" * 5000, "=" * 5000, "0a" * 5000, "password" * 4 + "_", "."]
    start = time.perf_counter()
    assert all(personal_data.word_shape(word) >= 0 for word in words)
    assert time.perf_counter() - start < 1
    model = personal_data.train_model()
    assert personal_data.find_spans([None, "", " \n ", "\n\n", " ".join(words)], model)[:4] == [([], [])] * 4
