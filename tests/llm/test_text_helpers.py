"""Helpers that need no Spark session, against brute force or round trips."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from basketflow.llm import html_text, packing, personal_data, quality, quotations
from basketflow.llm.dart_minhash import signatures
from basketflow.llm.tokens import TokenIds


def test_token_ids_equal_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    plain, ids = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), TokenIds(folder)
    random.seed(1)
    letters = "ab1 \n\t\x1c\x85\xa0½日'stl_-!.,\r<|>é"
    texts = ["".join(random.choice(letters) for _ in range(random.randint(0, 14))) for _ in range(5000)]
    for text in [*texts, "the cat, the  hat <|endoftext|> x", "a<|endoftext|>", "<|endoftext|><|endoftext|> b", "<|endoftext"]:
        assert np.frombuffer(ids.of(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert ids.of(None) == b""


def _check_plan(counts, capacity=2048):
    fill, ranks = Counter(), {length: [] for length in counts}
    spans = {}
    for length, first, end, sequence, offset in packing.packing_plan(counts, capacity):
        ranks[length].append((first, end))
        for i in range(end - first):
            fill[sequence + i] += length
            spans.setdefault(sequence + i, []).append((offset, offset + length))
    for length, n in counts.items():
        runs = sorted(ranks[length])
        assert [a for a, _ in runs] == [0, *[b for _, b in runs[:-1]]] and runs[-1][1] == n
    for places in spans.values():
        places.sort()
        assert places[0][0] == 0 and all(a[1] == b[0] for a, b in zip(places, places[1:]))
    assert max(fill.values()) <= capacity
    return len(fill), sum(length * n for length, n in counts.items()) / capacity


def test_packing_places_every_piece_once_and_wastes_little():
    random.seed(2)
    _check_plan({5: 1})
    _check_plan({2048: 3, 1: 1})
    _check_plan({1025: 7})
    used, needed = _check_plan(Counter(random.randint(1, 2048) for _ in range(20_000)))
    assert used < 1.02 * needed
    assert packing.packing_plan({}) == []


def test_cut_points_keep_whole_sequences_last():
    assert packing.cut_points(10, 4) == [(0, 2), (2, 4), (6, 4)]
    assert packing.cut_points(4, 4) == [(0, 4)] and packing.cut_points(1, 4) == [(0, 1)]


def test_dart_signatures_estimate_weighted_similarity():
    random_ = np.random.default_rng(1)
    elements = random_.integers(0, 2**63, 300).astype(np.uint64)
    one = random_.uniform(0.2, 3, 300)
    two = np.where(random_.random(300) < 0.8, one, random_.uniform(0.2, 3, 300))
    rows = signatures(np.tile(elements, 2), np.concatenate([one, two]), np.repeat([0, 1], 300), 3, 4000)
    exact = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((rows[0] == rows[1]).mean() - exact) < 0.03
    assert not rows[2].any()


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_matches(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and doubled % 10 == 0):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            yield (kind, *m.span())


def test_personal_data_patterns_equal_plain_regular_expressions():
    model = personal_data.train_model()
    random.seed(3)
    texts = ["".join(random.choice("a1@.+-( )5\n9%Z") for _ in range(random.randint(0, 60))) for _ in range(5000)]
    for text, (base, _) in zip(texts, personal_data.find_spans(texts, model)):
        assert base == list(_plain_matches(text))


def test_word_shape_model_adds_what_patterns_miss():
    # Made-up numbers and a made-up key.
    text = 'call 6011000990139423 4929123456781235 or token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" in 1999.'
    ((base, more),) = personal_data.find_spans([text], personal_data.train_model())
    assert base == []
    assert personal_data.masked(text, more) == 'call <NUMBER> <NUMBER> or token = "<SECRET>" in 1999.'


PAGE = """<html><head><title>x</title><script>var a = "<p>no</p>"</script></head><body>
<header><nav><a href=/>Home</a></nav></header><div id="cookie-notice">We use cookies.</div>
<div class=wrap><div class="content"><h1>The  title &amp; more</h1><p>First para<b>graph</b> with<br>a break
&lt;tag&gt; and a <a href="x">link</a> among a good number of words.<ul><li>one<li>two</ul>
<p>Second paragraph, also with a good number of words in it.</div>
<div class="comments"><p>I liked it very much!</p></div></div><form><label>mail</label></form><footer>(c)</footer>"""


def test_main_text_of_a_page():
    assert html_text.main_text(PAGE).split("\n\n") == [
        "The title & more",
        "First paragraph with a break <tag> and a link among a good number of words.",
        "one",
        "two",
        "Second paragraph, also with a good number of words in it.",
    ]
    assert [html_text.main_text(p) for p in (None, "", "plain", "<p>a", "<")] == ["", "", "plain", "a", "<"]


def test_only_attribute_names_hide_an_element():
    page = '<div style="overflow: hidden"><article><p title="the hidden cost">One.</p><p {}>Two.</p></article></div>'
    for shown in ("data-hidden", "title='a hidden id=menu'", "aria-hidden=false", 'alt = "x hidden"', "class=menu"):
        assert html_text.main_text(page.format(shown)) == "One.\n\nTwo."
    for hidden in ("hidden", "HIDDEN=''", 'title="x"hidden', "aria-hidden = 'true'"):
        assert html_text.main_text(page.format(hidden)) == "One."


def test_a_long_article_in_sections_stays_whole():
    def section(name, n, length):
        paragraphs = [f"{name}{i} ".ljust(length, "x") for i in range(n)]
        return paragraphs, "<section>" + "".join(f"<p>{p}</p>" for p in paragraphs) + "</section>"

    menu = "<div><a href=/>Home</a> <a href=/a>About</a></div>"
    for sizes in ([(5, 300)] * 3, [(5, 300)] * 8, [(5, 1000), (2, 200), (1, 40)], [(1, 40), (9, 300), (3, 250)]):
        parts = [section(name, *size) for name, size in zip("abcdefgh", sizes)]
        expected = [p for paragraphs, _ in parts for p in paragraphs]
        joined = "".join(markup for _, markup in parts)
        for page in (f"<body>{menu}{joined}", f"<body>{menu}<div>{joined}</div>{menu}<div>(c) 2020</div>"):
            text = html_text.main_text(page).split("\n\n")
            assert [t for t in text if t != "(c) 2020"] == expected
    sources = "<h2>Sources</h2><ul><li><a href=1>One</a><li><a href=2>Two</a></ul>"
    for page in (f"<div>{joined}{sources}</div>", f"{joined}{sources}"):
        assert html_text.main_text(page).split("\n\n") == [*expected, "Sources", "One", "Two"]


def test_names_alone_do_not_drop_article_text():
    text = "A paragraph of the article with a good number of words in it, as long as the others are."
    thin = '<div class="sidebar"><a href=1>One</a> <a href=2>Two</a></div><div class="ad">Buy!</div>'
    sections = "".join(
        f"<section id={name}><h2 id={name}>{name}</h2><p>{text}</p><p>{text}</p></section>"
        for name in ("how-to-search-files", "related-work", "social-effects")
    )
    parts = [t for name in ("how-to-search-files", "related-work", "social-effects") for t in (name, text, text)]
    for tag in ("article", "main", "div"):
        page = f'<div class="layout has-sidebar">{thin}<{tag}>{sections}{thin}</{tag}></div>'
        assert html_text.main_text(page).split("\n\n") == parts
    plain = f'<div class="layout has-sidebar">{thin}<article><p>{text}</p><p class=notice>{text}</p></article></div>'
    assert html_text.main_text(plain).split("\n\n") == [text, text]
    # Made-up comments, longer than the article.
    comments = f'<div id=comments>{f"<div class=comment><p>{text} {text}</p></div>" * 30}</div>'
    assert html_text.main_text(plain + comments).split("\n\n") == [text, text]


def test_deep_and_broken_markup_ends():
    for page in ("<div>" * 20_000 + "x", "<b " * 50_000, "<!--" * 50_000, '<a "' * 20_000, "</b>" * 50_000):
        html_text.main_text(page)


def test_isotonic_regression_pools_violators():
    fitted = quality.isotonic(np.array([0.1, 0.5, 0.3, 0.9]), np.array([1, 1, 3, 1]))
    assert np.allclose(fitted, [0.1, 0.35, 0.35, 0.9])


def test_quote_levels():
    # A made-up reply.
    text = "I agree.\n\nOn Monday, A. Writer wrote:\n> Shall we go?\n> > Who comes?\n"
    own, levels, _, _ = quotations.split_quotes(text)
    assert own == "I agree." and levels == ["i agree.", "shall we go?", "who comes?"]
    assert quotations.split_quotes(None)[0] == ""

PARAGRAPHS = [f"Paragraph {i} tells of the harbour, the boats and the people who left before the storm came in." for i in range(5)]
REMARKS = [f"Remark {i} by a reader who has quite a lot to say about this and that, at some length too." for i in range(4)]
ARTICLE = "<h1>The harbour</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
PLAIN = "".join(f"<p>{r}</p>" for r in REMARKS)
ITEMS = "<ul>" + "".join(f"<li>{r}</li>" for r in REMARKS) + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{ARTICLE}</div><div id='comments'><h2>Comments</h2>{PLAIN}</div>",
        f"<div>{ARTICLE}</div><div id=comments><h2>Comments</h2>{ITEMS}</div>",
        f"<main><div>{ARTICLE}</div><section id='comments'><h2>Comments</h2>{PLAIN}</section></main>",
        f"<article>{ARTICLE}<section id='comments'><h2>Comments</h2>{PLAIN}</section></article>",
        f"<article>{ARTICLE}<h2>Comments</h2>" + "".join(f"<div class='comment even'><p>{r}</p></div>" for r in REMARKS) + "</article>",
        f"<article>{ARTICLE}</article><div class='comments-area'>" + "".join(f"<article class='comment-body'>{PLAIN}{PLAIN}</article>" for _ in "ab") + "</div>",
        f"<form action='/' method=post><div>{ARTICLE}</div></form>",
        f"<form><article>{ARTICLE}</article><input name=q><select><option>All</select></form>",
        f"<div class='comments-open hentry'>{ARTICLE}</div><form id=search><label>Search</label><button>Go</button></form>",
    ],
)
def test_article_comes_without_comments_and_forms(page):
    # Made-up pages.
    assert html_text.main_text(f"<body>{page}</body>").split("\n\n") == ["The harbour", *PARAGRAPHS]


@pytest.mark.parametrize(
    "markup, text",
    [
        ("Press <button>OK</button> to go on.", "Press OK to go on."),
        ("A <label>labelled</label> word", "A labelled word"),
        ("So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds", "So x=2 holds"),
        ("Choose <select><option>one</select> now", "Choose now"),
    ],
)
def test_elements_within_a_line_do_not_end_it(markup, text):
    page = f"<body><article>{ARTICLE}<p>{markup}</p></article></body>"
    assert html_text.main_text(page).split("\n\n") == ["The harbour", *PARAGRAPHS, text]


def test_density_finds_the_article_without_its_element():
    pages = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.01/pages.parquet")["html"].to_pylist()
    same = 0
    for page in pages:
        renamed = re.sub(r"(?i)<(/?)(article|main)\b", r"<\1div", page or "")
        same += html_text.main_text(renamed) == html_text.main_text(page)
    assert same >= 0.95 * len(pages)
