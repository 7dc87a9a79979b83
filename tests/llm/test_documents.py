"""Quality, personal data, mixing, licences, page texts and the pipeline, on rows made up for the test."""

import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedyard.llm import html_text, licences, mixing, pii, quality

PROSE = "The quick brown fox jumps over a lazy dog while seven wise owls watch from their old oak tree tonight. "


def frame(spark, texts, extra="kept int"):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], f"doc_id long, text string, {extra}")


def plain_measures(text):
    words = (text or "").split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if line.split()]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


def test_measures(spark):
    a = " ".join(f"w{i}" for i in range(30))
    texts = [None, "", "\n \n", PROSE, f"{a} {a}", f"{a}\n{a}\n\n x#|", "same " * 40, " ".join(a.split()[:8]) + " y " + a]
    rows = quality.with_measures(frame(spark, texts, "_measures int")).select("_row.doc_id", "_measures").collect()
    assert {r.doc_id: tuple(r["_measures"])[:5] for r in rows} == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_quality_keeps_prose_and_drops_junk(spark):
    good = [f"{PROSE}Story {i} of many, told {i * 7} times by the river." for i in range(60)]
    junk = ["### $$$ %%% word*** " * 12, "BUY!! NOW!! " + " ".join(f"W{i}!!" for i in range(40)), "too short", PROSE * 3, None]
    docs = frame(spark, good + junk)
    left = quality.good_documents(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(range(60))
    assert quality.good_documents(spark, docs.limit(0), "").count() == 0


def test_one_fault_does_not_reject_running_text(spark):
    """Clean texts with a table or in Chinese, among junk made up for the test."""
    good = [f"{PROSE}Story {i} of many, told {i * 7} times by the river." for i in range(60)]
    table = f"{PROSE}This is the story of the owls and of the fox in a table:\n" + "\n".join(f"| {i}000 | {i}500 |" for i in range(8))
    chinese = "\n".join(f"今天我们在河边看到了第{i}只鸟，它的羽毛是蓝色的。" for i in range(24))
    junk = [" ".join(f"w{i}x{k}$$$" for k in range(40)) for i in range(8)]
    junk += [" ".join(f"W{i}X{k}!!" for k in range(40)) for i in range(8)]
    left = quality.good_documents(spark, frame(spark, [*good, table, chinese, *junk]), "")
    assert {r.doc_id for r in left.collect()} == set(range(62))


def test_measures_are_computed_once(spark):
    """Filters on the verdict must not repeat the work on words that leads to it."""
    plan = quality.good_documents(spark, frame(spark, [PROSE]), "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_distinct") <= 4


def test_rules_that_others_contradict_lose_trust(spark):
    rows = [(1, 1, -1)] * 50 + [(1, 1, 0)] * 50 + [(-1, -1, 0)] * 20
    trust = quality.estimate(spark.createDataFrame(rows, "a int, b int, c int"), ["a", "b", "c"])
    assert trust["a"] > 0.9 and trust["c"] < 0.3


def spans(spark, text):
    row = pii.with_spans(frame(spark, [text])).first()
    return [(s.kind, s.value) for s in row["_base"]]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("mail a.b@c-d.org, or x@y", [("email", "a.b@c-d.org")]),
        ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
        ("1.2.3.4.5.6.7.8 and 256.1.1.1 and 010.0.0.001", [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("ip", "010.0.0.001")]),
        ("card 4111-1111 1111 1111, not 4111111111111112", [("card", "4111-1111 1111 1111")]),
        ("é漢 +1 (555) 010-9999.", [("phone", "+1 (555) 010-9999")]),
        ("1" * 60_000 + "a" * 60_000 + "@", []),
        (None, []),
    ],
)
def test_personal_data_by_form(spark, text, expected):
    assert spans(spark, text) == expected


def test_places_are_code_points(spark):
    text = "😀 a@b.c 漢 a@b.c"
    row = pii.with_spans(frame(spark, [text])).first()
    assert [text[s.start : s.end] for s in row["_base"]] == ["a@b.c", "a@b.c"]


def test_disclosing_words_are_removed(spark):
    near = [f"story {i} of {chr(97 + i) * 6} Zanzibarian writes from zed@mail.org about {chr(97 + i) * 7}." for i in range(5)]
    docs = frame(spark, near + [PROSE, None, ""], "n_chars int")
    texts = {r.doc_id: r for r in pii.sanitised(spark, docs, "").collect()}
    assert all("Zanzibarian" not in texts[i].text and "<EMAIL>" in texts[i].text for i in range(5))
    assert "writes" not in texts[0].text and "aaaaaa" in texts[0].text
    assert texts[5].text == PROSE and texts[6].text is None and texts[7].text == ""
    assert texts[0].n_chars == len(texts[0].text)
    assert pii.sanitised(spark, docs.limit(0), "").count() == 0


def test_disclosing_words_of_copied_texts_and_rare_entities(spark):
    """People and addresses are made up for the test."""
    copied = ["Kim said, and Kim wrote, and Kim knew: kim@mail.org answers."] * 30
    rare = ["Only Wu said and wrote this: wu@mail.org answers."]
    others = [f"{PROSE}He said and wrote and knew this {i} times: only she answers." for i in range(400)]
    docs = frame(spark, copied + rare + others, "n_chars int")
    texts = {r.doc_id: r.text for r in pii.sanitised(spark, docs, "").collect()}
    assert texts[0] == texts[29] == "<TERM> said, and <TERM> wrote, and <TERM> knew: <EMAIL> answers."
    assert texts[30] == "Only <TERM> said and wrote this: <EMAIL> answers."
    assert texts[31] == others[0]


def test_targets_and_copies(spark):
    rows = [(i, s, 10, "x") for i, s in enumerate(["a"] * 10 + ["b"] * 40 + ["c"] * 2 + [None] * 20)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, target string").drop("target")
    targets = {r.source: (r.source_size, r.target) for r in mixing.source_targets(sized).collect()}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * 720)
    # a and c are full at twice their size; b and the documents without a source share the rest 1 to 3.
    assert targets["a"] == (100, 200) and targets["c"] == (20, 40)
    assert targets[None] == (200, 400) and targets["b"] == (400, pytest.approx(1080 - 640))
    first, again = (mixing.with_copies(sized, mixing.source_targets(sized)).orderBy("doc_id").collect() for _ in range(2))
    assert first == again and {r["_copies"] for r in first} <= {1, 2}


def test_mixed_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (2, None, None), (2, None, None)], "doc_id long, text string, source string")
    out = mixing.mixed(spark, docs, "")
    assert out.columns == docs.columns and sorted(r.doc_id for r in out.collect()) in ([1], [1, 1])
    assert mixing.mixed(spark, docs.limit(0), "").count() == 0


def test_licences(spark):
    others = [PROSE + str(i) for i in range(50)]
    model = licences.train(others)
    texts = [
        f"{PROSE}\nReleased under the MIT License.", "This work is licensed under the GNU General Public License, version 3.",
        "The driver lost his license in the city of Apache.", None, "", "Licensed under CC BY-NC 4.0.", PROSE,
    ]
    found = {(r.doc_id, r.paragraph, r.family) for r in licences.licence_notices(frame(spark, texts), model).collect()}
    assert found == {(0, 1, "mit"), (1, 0, "gpl"), (5, 0, "cc-by-nc")}


def test_licences_held_out():
    """Notices varied with another seed than the one trained on."""
    import numpy as np

    others = [f"{PROSE} {i} {i + 1}" for i in range(80)]
    model, random = licences.train(others), np.random.default_rng(99)
    right = total = 0
    for family, notices in licences.NOTICES.items():
        for notice in notices:
            for _ in range(20):
                found = licences.find_notices(licences.varied(notice, [], random), model)
                right += [f["family"] for f in found] == [family]
                total += 1
    assert right > 0.85 * total


@pytest.mark.parametrize(
    "notice,family",
    [
        ("Licensed under the Apache License 2.0", "apache"), ("Licensed under Apache-2.0", "apache"), ("MIT License", "mit"),
        ("GPLv2", "gpl"), ("This library is licensed under the LGPL v2.1 or later.", "lgpl"), ("# ISC License", "isc"),
        ("This plugin is distributed under the EPL 2.0.", "epl"), ("All photos here are released under CC0.", "cc0"),
        ("This is free and unencumbered software released into the public domain.", "unlicense"),
        ("Our code is available under the terms of the GNU Affero General Public Licence v3.", "agpl"),
        ("Text is available under the Creative Commons Attribution-ShareAlike License 3.0", "cc-by-sa"),
        ("You may share it: it is licensed under CC-BY-4.0", "cc-by"), ("(c) 2019 Some Company. All rights reserved", "reserved"),
        ("Licensed under the Python Software Foundation License", "unknown"),
        ("She lost her driving license in the city of Apache.", None), ("He studied at MIT and has the right of way.", None),
        ("The court gave permission to use the road.", None), ("Civil rights and free software were discussed.", None),
    ],
)
def test_notices_in_words_of_their_own(classifier, notice, family):
    found = [f["family"] for f in licences.find_notices(notice, classifier)]
    assert found == ([family] if family else [])


@pytest.fixture(scope="module")
def classifier():
    return licences.train([PROSE + str(i) for i in range(200)])


def test_licences_of_an_empty_table_and_a_very_long_text(spark, classifier):
    docs = frame(spark, [(PROSE + "\n") * 20_000 + "MIT License", PROSE * 20_000])
    assert [(r.doc_id, r.paragraph) for r in licences.licence_notices(docs, classifier).collect()] == [(0, 20_000)]
    assert licences.licence_notices(docs.limit(0), classifier).count() == 0
    assert licences.sample_paragraphs(docs.limit(0)) == []


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="x7">Site {site}</div>
<article><h1>Title &amp; {i}</h1><p><b>First  {i}<br>line<p>Second<div class="comments"><p>Nice!</div></article>
<footer>&copy; site</footer>"""


def test_page_texts(spark):
    rows = [(i, "http://a.b/x", PAGE.format(i=i, site="a")) for i in range(5)]
    odd = [(10, None, None), (11, "u", ""), (12, "u", "plain <b>text"), (13, "u", "<p>a</p><form><p>b</form>c<p")]
    free = [(20 + i, "http://c.d/", f"<div class=m1>Always the same</div><div class=m2><p>Story {i}</div>") for i in range(5)]
    pages = spark.createDataFrame(rows + odd + free, "page_id long, url string, html string")
    text = {r.page_id: r.text for r in html_text.with_main_text(pages).collect()}
    assert text[3] == "Title & 3\nFirst 3 line\nSecond"
    assert (text[10], text[11], text[12], text[13]) == ("", "", "plain text", "a\nc")
    assert text[22] == "Story 2"
    assert html_text.with_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    "page,expected",
    [
        ('<body class="single no-sidebar"><p>Text</p></body>', "Text"),
        ('<body class="search"><p>Text</p></body>', "Text"),
        ('<article class="post comments-open"><p>Text</p></article>', "Text"),
        ('<article><h2 id="social-impact">Impact</h2><h2 id="related">Others</h2><p>Text</p></article>', "Impact\nOthers\nText"),
        ('<article><section id="discussion"><p>Text</p></section></article>', "Text"),
        ('<p>Text</p><div class="wide sidebar">Links</div><div id="comments"><article class="comment">Nice!</article></div>', "Text"),
    ],
)
def test_names_that_only_contain_a_listed_word_keep_their_text(page, expected):
    assert html_text.main_text(page) == expected


@pytest.mark.parametrize(
    "page,expected",
    [
        ('<p>Text</p><section class="comment-list"><p>Nice!</p></section><div id="comments-area">More</div>', "Text"),
        ('<p>Text</p><div class="site-footer">(c)</div><div id="cookie-banner">OK?</div><div class="ad-slot">Buy</div>', "Text"),
        ('<article>Text</article><aside><article>Other story</article></aside>', "Text"),
        ('<form><article>Text</article></form>', "Text"),
        ('<div class="entry-header">Title</div><div class="market-share has-sidebar">Text</div>', "Title\nText"),
        ("<head><title>Name</title><meta charset=utf-8><p>Text", "Text"),
        ("<html><head><title>Name</title><body><p>Text", "Text"),
        ('<p title="open>Text</p><p>More</p>', "Text\nMore"),
        ("<p>1 < 2 and 3 > 2</p><p>Text <a hre", "1 < 2 and 3 > 2\nText"),
    ],
)
def test_parts_of_pages_told_by_their_names_and_places(page, expected):
    assert html_text.main_text(page) == expected


@pytest.mark.parametrize("part", ["<a ", "<a '", "<div>", "</div><b", "<p>x</i>", "<!x", '<a b="', "<div><li>"])
def test_broken_pages_take_time_in_proportion(part):
    """Pages made up for the test: 400,000 characters take seconds even where tags never end."""
    started = time.process_time()
    html_text.main_text(part * (400_000 // len(part)))
    assert time.process_time() - started < 20


def test_copies_of_an_article_do_not_make_it_part_of_the_site(spark):
    article = '<article class="post"><div class="byline">By {i}</div><p>{text}</p></article>'
    plain = '<div class="top">Always here</div><div class="content"><p>{text}</p></div>'
    rows = [
        (1000 * k + i, f"http://{k}.org/", page.format(i=i, text="Copied" if i < 80 else f"Story {i}"))
        for k, page in enumerate((article, plain))
        for i in range(100)
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = {r.page_id: r.text for r in html_text.with_main_text(pages).collect()}
    assert (text[3], text[90]) == ("By 3\nCopied", "By 90\nStory 90")
    assert (text[1003], text[1090]) == ("Copied", "Story 90")


def test_pipeline(spark, tmp_path):
    texts = [f"{PROSE}Chapter {i}: {chr(97 + i) * 5} went to see {chr(98 + i) * 6} and wrote to me{i}@mail.org." for i in range(12)]
    texts += [texts[0], "junk", None]
    docs = spark.createDataFrame(
        [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in out.select("doc_id").collect()}
    assert ids and ids <= set(range(12))
    assert out.where(~F.col("round_trip") | F.col("text").contains("@")).count() == 0
