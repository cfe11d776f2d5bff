"""Personal data in texts: patterns, and a word-shape model for what they miss.

Patterns find e-mail addresses, IPv4 addresses, payment cards and phone
numbers.  A linear-chain conditional random field over the shapes of words and
the words before them adds ``number`` (phone and card numbers that fail the
patterns' checks), ``secret`` (keys, tokens and passwords), ``identity`` (numbers
of people's papers) and ``account`` (bank accounts).  It is trained on the
labelled lines of ``personal_examples`` and reads every line.

No match crosses a line end.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketflow.llm.crf import ChainModel, train
from basketflow.llm.personal_examples import LABELS, labelled_lines

BASE_KINDS = ["email", "ip", "card", "phone"]
MODEL_KINDS = ["number", "secret", "identity", "account"]
Span = tuple[str, int, int]

_CANDIDATE = re.compile(r"[0-9@]")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(line: str) -> Iterator[tuple[int, int]]:
    end, at = 0, line.find("@")
    while at >= 0:
        start = at
        while start > end and line[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(line, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = line.find("@", max(at + 1, end))


def base_spans(line: str) -> list[Span]:
    """Pattern matches in one line, by kind and start; ends are exclusive."""
    found: list[Span] = [("email", a, b) for a, b in _emails(line)] if "@" in line else []
    for m in _IP.finditer(line):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(line):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(line) if "+" in line else ():
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


# Forms that whole words may have; the first that fits counts.
_FORMS = [
    re.compile(form)
    for form in (
        r"[0-9]{1,4}[-/:.][0-9]{1,2}(?:[-/:.][0-9]{1,4})?",
        r"97[89][0-9-]{10,14}",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        r"\(?[0-9]{3}\)?|[0-9]{3}-[0-9]{3}-[0-9]{4}|\+[0-9]{1,3}",
        r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
        r"[A-Z]{2}[0-9]{2}(?:[A-Z]{4})?[0-9]{10,26}",
        r"[A-Z]{1,2}[0-9]{6,8}[A-Z]?",
        r"[A-Z]{2}[0-9]{2}",
        r"[0-9]+",
        r"[0-9][0-9,.]*%?",
        r"(?=.*[0-9])(?:[0-9a-f]{16,}|[0-9A-F]{16,})",
        r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_+/=-]{16,}",
    )
]
# Words that tell what follows them.
_HINTS = [
    r"(?:.*[_.-])?(?:password|passwd|passphrase|secret|token|credentials?|(?:api|access|secret)[_-]?key|apikey)(?:\W.*)?",
    r"phone|mobile|call|tel|telephone|fax|reach|cards?|numbers?",
    r"ssn|social|security|passport|identity",
    r"iban|account|bank",
    r"commit|isbn|sha[0-9]*|md5|checksum|hash|id|version|request",
]
_HINT = re.compile("(?:" + "|".join(f"({hint})" for hint in _HINTS) + r")\Z", re.IGNORECASE | re.ASCII)
_EDGES = "\"'#$%&*!,.;:|<>[]{}"
# Values of each feature of a word: digits, letters, telling character, form,
# quotes, hint, and whether a value is announced.
_SIZES = (7, 5, 6, len(_FORMS) + 2, 2, len(_HINTS) + 1, 2)
_CONTEXT = _SIZES[-2] * _SIZES[-1]


# A word's features are the digits of one number with these place values.
_PLACES = [math.prod(_SIZES[i + 1 :]) for i in range(len(_SIZES))]


@lru_cache(maxsize=50_000)
def word_shape(word: str) -> int:
    """The features of a word as one number."""
    core = word.strip(_EDGES)
    digits = mark = 0
    if core.isalpha():
        letters, form = len(core), len(_FORMS) + 1
    else:
        digits, letters = len(_NOT_DIGIT.sub("", core)), sum(map(str.isalpha, core))
        mark = next((i for i, c in enumerate("=+(.-", 1) if c in core), 0)
        form = next((i for i, f in enumerate(_FORMS, 1) if f.fullmatch(core)), 0) if digits else 0
    hint = _HINT.match(core) if letters and len(core) < 40 else None
    return (
        bisect_right((1, 3, 5, 9, 13, 20), digits) * _PLACES[0]
        + bisect_right((1, 3, 13, 24), letters) * _PLACES[1]
        + mark * _PLACES[2]
        + form * _PLACES[3]
        + (word[0] in "\"'") * _PLACES[4]
        + (hint.lastindex if hint else 0) * _PLACES[5]
        + (word[-1] in "=:" or word == "is")
    )


def word_shapes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(word_shape, words), np.int64, len(words))


# Where the features of each group begin.
_OFFSETS = np.cumsum([0, *_SIZES, _CONTEXT])


def _hints_before(shapes: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """What the word before each word hints at, and the one before that."""
    before, hints = shapes % _CONTEXT, []
    starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    for _ in range(2):
        before = np.roll(before, 1)
        before[starts] = 0
        hints.append(before)
    return hints


def features(shapes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Active features (words x groups) of lines with ``lengths`` words each:
    those of the word, and what the two words before it hint at."""
    columns = [*np.unravel_index(shapes, _SIZES), *_hints_before(shapes, lengths)]
    return np.stack([(c + o).astype(np.int16) for c, o in zip(columns, _OFFSETS)], axis=1)


def label_words(shapes: np.ndarray, lengths: np.ndarray, model: ChainModel) -> np.ndarray:
    """The model's label of every word.  Only lines with a word that may be personal
    data are decoded; most texts have few."""
    gains = model.gains()
    # Texts have few different shapes.
    known, shape_of = np.unique(shapes, return_inverse=True)
    of_shape = sum(gains[c + o] for c, o in zip(np.unravel_index(known, _SIZES), _OFFSETS)) + gains[-1]
    chance = of_shape[shape_of]
    for hints, offset in zip(_hints_before(shapes, lengths), _OFFSETS[len(_SIZES) :]):
        chance += gains[hints + offset]
    # Below zero by more than rounding errors: surely nothing.
    told = np.flatnonzero((chance > -1e-6).any(axis=1))
    decoded = np.zeros(len(lengths), bool)
    decoded[np.searchsorted(np.cumsum(lengths), told, "right")] = True
    within, labels = np.repeat(decoded, lengths), np.zeros(len(shapes), np.int64)
    labels[within] = model.decode(features(shapes[within], lengths[decoded]), lengths[decoded])
    return labels


@lru_cache(maxsize=1)
def train_model() -> ChainModel:
    """The model of the labelled lines."""
    rows = [(features(word_shapes(words), np.array([len(words)])), labels) for words, labels in labelled_lines()]
    return train(rows, sum(_SIZES) + 2 * _CONTEXT, len(LABELS))


_WORD = re.compile(r"\S+")
# Longest word that continues the number or account before it.
_PART_CHARS = {"number": 12, "account": 4}


# Characters that are looked at together; a longer text is a group of its own.
GROUP_CHARS = 500_000


def find_spans(texts: list[str | None], model: ChainModel) -> list[tuple[list[Span], list[Span]]]:
    """For every text its pattern matches, and what the model adds to them."""
    found, group, held = [], [], 0
    for text in texts:
        if group and held + len(text or "") > GROUP_CHARS:
            found += _spans_of_group(group, model)
            group, held = [], 0
        group.append(text)
        held += len(text or "")
    return found + _spans_of_group(group, model)


def _spans_of_group(texts: list[str | None], model: ChainModel) -> list[tuple[list[Span], list[Span]]]:
    found: list[tuple[list[Span], list[Span]]] = [([], []) for _ in texts]
    places, words, counts = [], [], []
    for i, text in enumerate(texts):
        offset = 0
        for line in (text or "").split("\n"):
            if _CANDIDATE.search(line):
                found[i][0].extend((kind, a + offset, b + offset) for kind, a, b in base_spans(line))
            held = line.split()
            if held:
                words += held
                counts.append(len(held))
                places.append((i, offset, len(line)))
            offset += len(line) + 1
    lengths = np.array(counts, np.int64)
    labels = label_words(word_shapes(words), lengths, model)
    ends = np.cumsum(lengths)
    for row in np.unique(np.searchsorted(ends, np.flatnonzero(labels), "right")):
        i, offset, size = places[row]
        line = texts[i][offset : offset + size]
        tags = labels[ends[row] - lengths[row] : ends[row]]
        base = [(a - offset, b - offset) for _, a, b in found[i][0]]
        found[i][1].extend((kind, a + offset, b + offset) for kind, a, b in _model_spans(line, tags, base))
    for base, _ in found:
        base.sort(key=lambda s: (BASE_KINDS.index(s[0]), s[1]))
    return found


def _model_spans(line: str, tags: np.ndarray, base: list[tuple[int, int]]) -> list[Span]:
    """Labelled words without what surrounds them, the parts of a number as one."""
    spans: list[Span] = []
    last = -2
    for at, word in enumerate(_WORD.finditer(line)):
        if not tags[at]:
            continue
        kind, text = MODEL_KINDS[tags[at] - 1], word[0]
        # In name=value only the value is secret.
        name = re.match(r"[^=:]*[=:](?=[^=])", text) if kind == "secret" else None
        start = word.end() - len(text[name.end() if name else 0 :].lstrip(_EDGES))
        end = word.start() + len(text.rstrip(_EDGES))
        if start >= end or any(a < end and start < b for a, b in base):
            continue
        if last == at - 1 and spans[-1][0] == kind and len(text) <= _PART_CHARS.get(kind, 0):
            start = spans.pop()[1]
        spans.append((kind, start, end))
        last = at
    return spans


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def detect(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts of pattern matches per kind, ``base_sha256`` over the
    matches, and ``spans``: matches and what the model adds, as
    ``kind:start:end`` in code points, by kind and start.

    A NULL or empty text has no spans.  Repeated rows stay; other columns are
    ignored.
    """
    model = train_model()

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = find_spans(batch.column(1).to_pylist(), model)
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in rows], pa.int64()) for k in BASE_KINDS]
            hashes = [hashlib.sha256(as_text(base).encode()).hexdigest() for base, _ in rows]
            every = [
                as_text(base + sorted(more, key=lambda s: (MODEL_KINDS.index(s[0]), s[1]))) for base, more in rows
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(hashes, pa.string()), pa.array(every, pa.string())],
                ["doc_id", *[f"n_{k}" for k in BASE_KINDS], "base_sha256", "spans"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in BASE_KINDS)
    return docs.select("doc_id", "text").mapInArrow(
        spans, f"doc_id {id_type}, {counts}, base_sha256 string, spans string"
    )


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; where
    spans overlap, the first one names the whole stretch."""
    out, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"<{kind.upper()}>"]
        end = max(end, stop)
    return "".join(out) + text[end:]


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; all else unchanged."""
    model, at = train_model(), docs.columns.index("text")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(at).to_pylist()
            new = [
                masked(text, base + more) if base or more else text
                for text, (base, more) in zip(old, find_spans(old, model))
            ]
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))

    return docs.mapInArrow(texts, docs.schema)
