"""Text operators on small made-up documents, held against plain one-machine versions."""

import datetime
import re

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from seatplan.llm import (
    block_labeller, line_dedup, page_blocks, page_text, revisits, secret_scan,
    sketches, toxicity,
)
from seatplan.llm.fm_index import FMIndex


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_lines_with_null_and_repeated_ids(spark):
    rows = [(None, "the same long line"), (1, "the same long line"), (1, "the same long line"), (2, "the same long line\nx")]
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [
        (0, "the same long line"), (1, "the same long line"), (1, "the same long line"), (2, "x")
    ]


def test_fingerprints_merge_and_estimate(spark):
    words = [f"w{i}" for i in range(4000)]
    row = spark.createDataFrame([(" ".join(words[:3000]), " ".join(words[1000:]), " ".join(words))], "a string, b string, c string")
    a, b, c = (sketches.fingerprint(F.col(x)) for x in "abc")
    r = row.select(sketches.merged(a, b) == c, sketches.resemblance(a, b), sketches.containment(a, c), sketches.distinct_shingles(c)).first()
    assert r[0] and abs(r[1] - 0.5) < 0.15 and r[2] > 0.9 and abs(r[3] - 4000) < 1200


def test_random_strings_stand_out_from_words(spark):
    rng = np.random.default_rng(3)
    pick = lambda letters, n: "".join(rng.choice(list(letters), n))
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = [(i, f"key {pick(alphabet, 40)} end") for i in range(60)]  # made up for the test
    rows += [(100 + i, "see " + "".join(rng.choice(["tion", "ing", "the", "and", "ent"], 10)) + " here") for i in range(300)]
    found = by_id(secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    assert sum(bool(found[i]["secrets"]) for i in range(60)) > 40
    assert sum(bool(found[100 + i]["secrets"]) for i in range(300)) < 15


def test_names_in_code_are_no_secrets_and_keys_of_letters_are(spark):
    rng = np.random.default_rng(6)
    names = ["getElementByIdAndName", "toLocaleDateString", "DEFAULT_BUFFER_SIZE", "internationalization", "abcdefghijklmnopqrstuvwxyz", "-" * 40]
    # keys made up for the test
    keys = ["".join(rng.choice(list(letters), 24)) for letters in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") for _ in range(20)]
    for strings in (names + keys, names, keys[:1]):
        docs = spark.createDataFrame([(i, f"see {s} here") for i, s in enumerate(strings)], "doc_id long, text string")
        found = {strings[i] for i, r in by_id(secret_scan.find_secrets(docs)).items() if r["secrets"]}
        assert not found & set(names)
        assert len(found) >= 0.9 * len(set(strings) - set(names))


def test_a_repeated_string_is_one_find(spark):
    rows = [(1, f"word{i}", 0) for i in range(1000)] + [(1, "odd", 12)] * 50
    assert secret_scan.thresholds(spark.createDataFrame(rows, "band int, found string, step int")).collect() == []


def test_index_finds_all_places():
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, 4, 3000)
    symbols[-1] = 0
    phrases = np.array([[1, 2, 3], [3, 3, 3], [1, 1, 2]])
    which, place = FMIndex(symbols).search(phrases)
    found = {(int(w), int(p)) for w, p in zip(which, place)}
    assert found == {(k, i) for k, p in enumerate(phrases) for i in range(2998) if (symbols[i : i + 3] == p).all()}


def test_toxicity_learns_pairs_and_holds_up(spark):
    rng = np.random.default_rng(4)
    filler = [f"f{i}" for i in range(50)]
    rows, labels = [], []
    for i in range(1200):
        insult, group = rng.random(2) < 0.5
        words = [*rng.choice(filler, 12), *["fool"] * int(insult), *["townsfolk"] * int(group)]
        rows.append((i, " ".join(rng.permutation(words))))
        labels.append((i, int(insult and group)))
    docs = spark.createDataFrame([*rows, (5000, None)], "doc_id long, text string")
    known = spark.createDataFrame([*labels, (1, None), (None, 1)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, known)).withColumn("held", toxicity.held_out(F.col("doc_id")))
    rows = [r for r in scored.collect() if r["held"] and r["doc_id"] < 5000]
    right = [(r["toxicity"] >= 0.3) == bool(labels[r["doc_id"]][1]) for r in rows]
    assert np.mean(right) > 0.95
    assert all(0 <= r["toxicity"] <= 1 for r in scored.collect())


def test_page_blocks():
    page = """<html><head><title>T</title></head><body class="home page"><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1>
    <p><b>One<br><p>two &lt;3<script>var x = "</p>"</script> <a title="a > b">x</a></article><!-- <p>no</p> --><footer>F"""
    blocks = page_blocks.page_blocks(page)
    assert [b.text for b in blocks] == ["Home", "A & B", "One", "two <3 x", "F"]
    assert blocks[0].path == ("html", "body", ".home", ".page", "nav", "a") or "nav" in blocks[0].path
    assert page_blocks.page_blocks(None) == page_blocks.page_blocks("") == []


@pytest.mark.parametrize(
    "inside, shown",
    [
        ('<svg viewBox="0 0 1 1"/>', "a b"),
        ("<svg><title/><svg><text>no</text></svg>no</svg>", "a b"),
        ("<math/>", "a b"),
        ("<math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math>", "a x=2 b"),
        ("<object data=x>", "a b"),
        ("<canvas>", "a b"),
        ("<noscript>", "a b"),
        ("<object>no<object>no</object>no</object>", "a b"),
        ("<canvas><!-- </canvas> -->no<script>'</canvas>'</script>no</canvas>", "a b"),
    ],
)
def test_elements_that_are_not_shown_take_no_other_text_along(inside, shown):
    page = f"<p>a {inside} b</p><p>c</p><svg><text>no</text></svg><p>d</p>"
    assert [b.text for b in page_blocks.page_blocks(page)] == [shown, "c", "d"]


def test_labeller_slopes_and_held_out_pages():
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(["some", "words", "for", "pages", "here"], rng.integers(1, 40))) for _ in range(300)]
    model = block_labeller.train(texts)
    pages = [block_labeller.practice_page(texts, rng) for _ in range(150)]
    chances = model.main_text([block_labeller.inputs(b) for b, _ in pages])
    assert np.mean(np.concatenate([(c > 0.5) == np.array(y) for c, (_, y) in zip(chances, pages)])) > 0.97
    x, real = block_labeller.fill_up([block_labeller.inputs(b) for b, _ in pages[:3]])
    y = np.zeros_like(real)
    y[0] = 1
    _, slopes = model.gradients(x, real, y)
    for k, at in ((0, (3, 5)), (1, (2, 40)), (4, (1, 20)), (6, (9,))):
        was, losses = model.weights[k], []
        for step in (1e-2, -1e-2):
            model.weights[k] = was.copy()
            model.weights[k][at] += step
            losses.append(model.gradients(x, real, y)[0])
        model.weights[k] = was
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(float(slopes[k][at]), rel=0.1, abs=2e-3)


@pytest.fixture(scope="module")
def labeller():
    rng = np.random.default_rng(11)
    words = "some words for the pages here, and others that follow. They end".split()
    return block_labeller.train([" ".join(rng.choice(words, rng.integers(1, 120))) for _ in range(2_000)])


def test_main_text(spark):
    body = "".join(f"<p>Sentence number {i} of the story.</p>" for i in range(6))
    page = f"<body><nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>Title</h1>{body}</article><section class=comments><p>Nice!</p></section></body>"
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    found = {r["page_id"]: r["main_text"] for r in page_text.extract(pages, page_text.fit(pages)).collect()}
    assert found == {1: "\n\n".join(["Title", *re.findall("<p>(Sen.*?)</p>", page)]), 2: "", 3: ""}


@pytest.mark.parametrize("before, inside, after", [
    ("", "<div id=mw-content-text>{}</div>", "<div id=catlinks><a href=/c>Categories</a></div>"),
    ("", "<article>{}</article>", "<div id=disqus_thread><p>I liked this one a lot.</p><p>Me too, thanks for it.</p></div>"),
    ("<div class=gdpr><p>We store small files on your device to make this site work.</p></div>", "<article>{}</article>",
     "<div class=widget><p>Get our letter every week.</p></div>"),
    ("", "<article>{}<ul><li><a href=/1>The first bridge</a></li><li><a href=/2>The second one</a></li></ul></article>", ""),
])
def test_main_text_of_layouts_with_unknown_names(labeller, before, inside, after):
    sentence = "The council met on Tuesday and agreed to repair the old bridge before the winter. "
    nav = "<nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>"
    main = inside.format("<h1>Bridge</h1>" + "".join(f"<p>{sentence * k}</p>" for k in (3, 2, 4)))
    page = f"<body>{before}{nav}{main}{after}<footer>About us</footer></body>"
    expected = page_text.BETWEEN.join(b.text for b in page_blocks.page_blocks(main))
    assert page_text.main_text([page], labeller) == [expected]


def test_revisits(spark):
    at = lambda day, hour=0: datetime.datetime(2024, 1, day, hour)
    url = "http://Example.org:80/a?b=2&a=1"
    rows = [
        (1, url, at(1), 200, {"ETag": '"x"', "Content-Type": "text/html", "Date": "1"}, "first"),
        (2, "https://example.org/a?a=1&b=2#top", at(1, 5), 304, {"etag": 'W/"x"', "date": "2", "content-type": "none"}, None),
        (3, url, at(9), 304, {"Date": "3"}, None),
        (4, url, at(10), 200, {"ETag": '"y"'}, "second"),
        (5, url, at(10), 304, {}, None),  # the response of the same moment is not earlier
        (6, url, at(11), 304, {"ETag": '"x"'}, None),
        (7, "http://example.org/b", at(11), 304, None, None),
        (8, None, None, 304, None, None),
    ]
    schema = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string"
    found = {r["record_id"]: r for r in revisits.resolve(spark.createDataFrame(rows, schema)).collect()}
    assert {i: (r["outcome"], r["source_id"], r["body"]) for i, r in found.items()} == {
        2: ("resolved", 1, "first"), 3: ("resolved", 1, "first"), 5: ("resolved", 1, "first"),
        6: ("validators differ", None, None), 7: ("no earlier response", None, None), 8: ("no earlier response", None, None),
    }
    assert found[2]["headers"] == {"etag": 'W/"x"', "date": "2", "content-type": "text/html"}
