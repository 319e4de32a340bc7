"""Token counts, licences, pages, lines, leaks, toxicity, chats and mixes against plain versions."""

import os
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.rows import documents
from trafficlake.llm import chat_format, decontaminate, html_text, license_scan, line_dedup, source_mix, token_counts, toxicity
from trafficlake.llm.license_rules import parse_rules


def read(spark, name):
    return spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{name}.parquet"))


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = token_counts.load_tokenizer(open(path, encoding="utf-8").read())
    odd = ["a<|endoftext|>b <|startoftext|>", "é x ́y", "a b c\x1cd\x85e", "don't 12,345 ΑΣ ΣΑΣ İ", "퟿漢字かな🙂🙂"]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(odd)]).select("doc_id", "text")
    docs = docs.union(read(spark, "documents").select(F.col("doc_id") + 100, "text"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in token_counts.count_tokens(docs, path).collect():
        n = len(tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len(texts[row.doc_id].encode()), n > 2048)


def brute_licenses(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    found = [
        (i, label)
        for phrase, label in license_scan.BASE_PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_base_phrases(spark):
    lines = ["Released under the MIT License. Under the MIT-license!", "apache license, VERSION 2.0 CC BY-NC cc by nc", "under the mitx license", "cc by", ""]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(lines)]).select("doc_id", "text")
    docs = docs.union(read(spark, "documents").select(F.col("doc_id") + 100, "text"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in license_scan.scan_licenses(docs).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute_licenses(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_rules_are_reachable_and_resolved(spark):
    for label, _, keyword, pattern in parse_rules():
        assert any(s.strip() in f"{keyword} {pattern}" for s in license_scan.STEMS), (label, keyword)
    texts = {
        1: ("Licensed under the GNU Lesser General Public License, version 2.1.", "lgpl-2.1"),
        2: ("Creative Commons Attribution-ShareAlike 4.0", "cc-by-sa"),
        3: ("Copyright 2020 Someone. All rights reserved. BSD 3-Clause License", "bsd-3,proprietary"),
        4: ("Mozilla Public License Version 2.0 and the Boost Software License", "bsl-1,mpl-2"),
        5: ("a licence to print money", ""),
    }
    docs = documents(spark, [(i, t, "s") for i, (t, _) in texts.items()])
    assert {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()} == {i: x for i, (_, x) in texts.items()}


def test_licences_in_a_long_text(spark, monkeypatch):
    """Blocks give what one pass gives, and a text full of licences is read in linear time."""
    r = random.Random(5)
    names = ["under the MIT license", "GNU Lesser General Public License, version 2.1", "é words", "BSD 3-Clause License", "gpl"]
    texts = [" ".join(r.choices(names, k=k)) for k in (1, 30, 60, 90, 400)]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(texts)])
    monkeypatch.setattr(license_scan, "BLOCK", 1 << 20)
    whole = sorted(license_scan.scan_licenses(docs).collect())
    monkeypatch.setattr(license_scan, "BLOCK", 300)
    assert sorted(license_scan.scan_licenses(docs).collect()) == whole and len(whole[4].detections) > 200
    monkeypatch.undo()
    full = spark.range(1).selectExpr("id AS doc_id", "repeat('Under the MIT License. ', 100000) AS text")
    row = license_scan.scan_licenses(full).selectExpr("n_base", "size(detections) AS n", "labels").first()
    assert tuple(row) == (100000, 100000, "mit")


PAGE = """<html><head><title>T</title><script>if (a<b) document.write("<p>no</p>")</script></head><body>
<header class="site-header"><a href="/">Home</a></header><div id="nav-menu"><ul><li><a>One</a><li><a>Two</a></ul></div>
<div class="cookie-notice">We use cookies, many of them, all the time.</div>
<div class="content"><h1>The  title</h1><p>First &amp; <b>bold</b> paragraph, with commas, and
length, so that it scores, well enough.<p>Short.<ul><li>item one<li>item two</ul>
<div class="ad">Buy now</div><blockquote>Quoted, at some length, as well.</blockquote><form><input><label>Mail</label></form>
<p>Last&nbsp;one &#8212; done.</div>
<aside>Related, things, to, read</aside><div class="comments"><p>I disagree, strongly, with all of this, and more.</p></div>
<footer>&copy; someone</footer></body></html>"""


def test_article_is_found_among_its_surroundings():
    assert html_text.main_text(PAGE).split("\n") == [
        "The title", "First & bold paragraph, with commas, and length, so that it scores, well enough.", "Short.",
        "item one", "item two", "Quoted, at some length, as well.", "Last one — done.",
    ]


def test_names_are_only_a_hint():
    long = "A paragraph of some length, with commas, that tells the story. " * 3
    text = long.strip()
    for wrapper in ('div class="site has-sidebar"', 'div class="sidebar-left"', 'div id="search-results"', "form"):
        page = f'<body><{wrapper}><article><p>{long}</p></article></{wrapper.split()[0]}><div class="ad">Buy</div></body>'
        assert html_text.main_text(page) == text
        assert html_text.main_text(page.replace("article>", "div>")) == text
    parts = (
        '<section id="side-effects"><p>Nausea.</p></section><h2 id="related-work">Related work</h2><p id="notice">Note.</p>'
        '<h3><span id="legal">Law</span></h3><div class="section" id="legal-status"><p>Legal.</p></div>'
    )
    page = f'<article><p>{long}</p>{parts}<div id="comments"><p>I disagree.</p></div></article>'
    assert html_text.main_text(page).split("\n") == [text, "Nausea.", "Related work", "Note.", "Law", "Legal."]


def test_short_parts_beside_the_container_stay():
    long = ("A paragraph of some length without commas that tells the story. " * 3).strip()
    body = f'<div class="body">{f"<p>{long}</p>" * 5}</div>'
    beside = 'Loose <b>text</b> here.<div><p>One closing paragraph.</p></div><div><a href="/">Next</a></div>'
    expected = [long] * 5 + ["Loose text here.", "One closing paragraph."]
    assert html_text.main_text(f"<body><div>{body}{beside}</div></body>").split("\n") == expected
    for tag in ("article", "main"):
        assert html_text.main_text(f"<body><{tag}>{body}{beside}</{tag}></body>").split("\n") == [*expected, "Next"]
    comments = f'<div id="comments"><article class="comment"><p>{long}</p></article></div>'
    assert html_text.main_text(f"<main><h1>Title</h1><article>{body}</article>{comments}</main>").split("\n") == ["Title"] + [long] * 5


def test_sample_pages(spark):
    """In the sample pages the article element holds the text, which a regular expression can cut out too."""
    pages = {r.page_id: r.html for r in read(spark, "pages").collect()}
    for row in html_text.extract_text(read(spark, "pages")).collect():
        article = re.search("<article>(.*?)</article>", pages[row.page_id], re.S)[1]
        blocks = [" ".join(html_text.html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n".join(b for b in blocks if b) and row.n_chars == len(row.text)


def test_recurring_lines_go(spark):
    own = [f"{'abcdefghijklmnop'[i]}{i} is a line that only one document holds {i}" for i in range(12)]
    rows = [(i, f"{own[i]}\nPage {i} of 12 printed by the user u{i}x today\n\nThis exact line is everywhere", "s") for i in range(12)]
    rows.append((20, "Page one of two is held once", "s"))
    found = {r.doc_id: r for r in line_dedup.drop_recurring_lines(documents(spark, rows), 10).collect()}
    assert all(found[i].text == own[i] + "\n" and found[i].n_dropped == 2 and found[i].n_lines == 4 for i in range(12))
    assert found[20].text == rows[-1][1] and found[20].n_dropped == 0


def test_a_line_recurs_from_three_unlike_texts_on(spark):
    own = [f"{w} stands in a text of its own, which says something about {w}" for w in "ash birch cedar elm fir oak pine yew".split()]
    line = "This work is licensed under a licence."
    rows = [(i, f"{own[i]}\n{line}", "s") for i in range(3)]
    rows += [(10 + i, f"{own[3]}\nheld by copies of one text only", "s") for i in range(12)]
    rows += [(30 + i, "\n".join([*own[4:], f"near copy {'abcd'[i]}"]), "s") for i in range(4)]
    rows += [(40 + i, f"{'xy'[i]} is here\nheld by two texts only", "s") for i in range(2)]
    found = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(documents(spark, rows)).collect()}
    assert found == {i: own[i] if i < 3 else t for i, t, _ in rows}


ITEM = "A farmer has 12 cows and sells 5 of them to Maria for 300 dollars each, then buys 12 more"


def test_leaks(spark):
    filler = "nothing to see here just other words that fill the text "
    texts = {
        1: filler * 3 + ITEM + " " + filler,
        2: filler + ITEM.upper().replace(",", " ;") + filler,
        3: filler + ITEM.replace("12", "40").replace("5", "7").replace("300", "90.5").replace("Maria", "Peter"),
        4: filler + ITEM.replace("12 cows", "40 cows").replace("5", "7"),
        5: filler * 4,
        6: "so: what is the very short question asked here? " + filler,
        7: " ".join(ITEM.split()[:9]),
    }
    benchmark = spark.createDataFrame([(10, ITEM), (11, "What is the very short question asked here"), (12, "too short")], "item_id long, text string")
    docs = documents(spark, [(i, t, "s") for i, t in texts.items()])
    for most in (2_000_000, 0):  # broadcast and shuffled
        rows = decontaminate.contaminated(docs, benchmark, broadcast_windows=most).collect()
        assert {(r.doc_id, r.item_id, r.reworded) for r in rows} == {(1, 10, False), (2, 10, False), (3, 10, True), (6, 11, False)}
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [4, 5, 7]


def test_a_verbatim_passage_counts_whatever_follows(spark):
    filler = "nothing to see here just other words that fill the text "
    texts = {1: filler + ITEM.replace("12 more", "7 more"), 2: filler + ITEM.replace("12 cows", "40 cows").replace("5", "7")}
    benchmark = spark.createDataFrame([(10, ITEM)], "item_id long, text string")
    rows = decontaminate.contaminated(documents(spark, [(i, t, "s") for i, t in texts.items()]), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.reworded) for r in rows] == [(1, 10, False)]


def test_short_items_match_word_for_word(spark):
    texts = {1: "Quiz: what is the capital of FRANCE? Paris.", 2: "What is the capital of Spain?", 3: ITEM}
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, ""), (3, ITEM)], "item_id long, text string")
    docs = documents(spark, [(i, t, "s") for i, t in texts.items()])
    for most in (2_000_000, 0):  # broadcast and shuffled
        rows = decontaminate.contaminated(docs, benchmark, broadcast_windows=most).collect()
        assert {(r.doc_id, r.item_id, r.matched, r.first_word) for r in rows} == {(1, 1, 6, 1), (3, 3, 20, 0)}


def test_every_leaked_passage_is_found(spark):
    """Against a plain search for whole items among the words of the sample documents."""
    words = lambda t: " " + " ".join(re.findall(r"[^\W_]+", t.lower())) + " "
    items = {r.item_id: words(r.text) for r in read(spark, "benchmark").collect()}
    docs = {r.doc_id: words(r.text) for r in read(spark, "documents").collect()}
    expected = {(d, i) for d, t in docs.items() for i, item in items.items() if item in t}
    found = decontaminate.contaminated(read(spark, "documents"), read(spark, "benchmark")).collect()
    assert expected and expected <= {(r.doc_id, r.item_id) for r in found}
    assert all(r.matched >= 13 for r in found)


def test_toxicity_on_held_out_labels(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.1"), "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    scored = toxicity.score_toxicity(docs, labels.where(~held_out)).join(labels.where(held_out).select("doc_id", F.col("toxic").alias("y")), "doc_id")
    n = Counter((r.y, r.toxic) for r in scored.collect())
    assert n[1, True] / (n[1, True] + n[1, False]) > 0.85
    assert n[0, True] / (n[0, True] + n[0, False]) < 0.01


def test_severity_grows_with_insults(spark):
    r = random.Random(2)
    plain = [" ".join(r.choices("the of and to in is it on as at by for with from".split(), k=40)) for _ in range(400)]
    # Insults made up for the test.
    bad = [f"{t} {' '.join(r.sample(['grobble', 'snurfish', 'blatzer', 'womptard', 'klodder', 'fimpish', 'drobbel'], 1 + i % 7))}" for i, t in enumerate(plain[:140])]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(plain + bad)])
    labels = spark.createDataFrame([(i, int(i >= 400)) for i in range(540)], "doc_id long, toxic int")
    severity = {row.doc_id: row.severity for row in toxicity.score_toxicity(docs, labels).collect()}
    mean = [sum(severity[400 + i] for i in range(k, 140, 7)) / 20 for k in range(7)]
    assert max(severity[i] for i in range(400)) < 0.3 < mean[0] and mean == sorted(mean) and mean[6] > mean[0] + 1


def test_each_speaker_is_the_assistant_once(spark):
    # Turns made up for the test.
    turns = [("system", "Be kind."), ("Ann", "Hi 🙂"), ("Bob <b>", "Hello"), ("Cy", ""), ("Ann", "Bye\nnow")]
    table = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    found = {r.speaker: r for r in chat_format.rotate_perspectives(table).collect()}
    assert set(found) == {"Ann", "Bob <b>", "Cy"}
    for me, row in found.items():
        learned = [row.rendered[s.start : s.start + s.length] for s in row.learn]
        assert learned == [f"{t}<|im_end|>" for r, t in turns if r == me]
        heads = ["system" if r == "system" else "assistant" if r == me else f"user name={re.sub(r'[ <>|]+', '_', r)}" for r, _ in turns]
        assert row.rendered == "".join(f"<|im_start|>{h}\n{t}<|im_end|>\n" for h, (_, t) in zip(heads, turns))


def test_long_dialogue_comes_in_segments(spark):
    table = spark.range(1000).selectExpr("1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'a', 'b') AS role", "string(id) AS text")
    rows = chat_format.rotate_perspectives(table, segment=100).collect()
    assert len(rows) == 20 and all(r.n_turns == 100 and r.n_learned == 50 for r in rows)


def test_segments_hold_turns_not_turn_numbers(spark):
    """A dialogue without numbers is cut all the same, and its opening instructions head every segment."""
    # Turns made up for the test.
    table = spark.range(250).selectExpr(
        "CAST(NULL AS LONG) AS conv_id", "IF(id = 0, NULL, 5L) AS turn", "IF(id = 0, 'system', 'Ann') AS role", "string(id) AS text"
    )
    rows = sorted(chat_format.rotate_perspectives(table, segment=100).collect(), key=lambda r: r.segment)
    assert [(r.segment, r.n_turns, r.n_learned) for r in rows] == [(0, 100, 99), (1, 101, 100), (2, 51, 50)]
    assert all(r.rendered.startswith("<|im_start|>system\n0<|im_end|>") for r in rows)


def brute_targets(sizes, weights=(1, 2, 3), most=3.0):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_names = {}, float(sum(sizes.values())), list(names)
    while open_names:
        level = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if weight[s] * level > most * sizes[s]]
        if not full:
            return target | {s: weight[s] * level for s in open_names}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
            open_names.remove(s)
    return target


@pytest.mark.parametrize("leaf", [16, 1024])
def test_mix_meets_its_targets(spark, monkeypatch, leaf):
    monkeypatch.setattr(source_mix, "LEAF", leaf)
    r = random.Random(7)
    rows = [(i, "w " * int(r.lognormvariate(3, 1)), r.choice(["a", "a", "a", "a", "B", "é", None, "tiny"] if i % 40 else ["tiny"])) for i in range(3000)]
    rows = [(i, t, s if s != "tiny" or i % 40 == 0 else "a") for i, t, s in rows]
    docs = documents(spark, rows)
    found = source_mix.mix_sources(docs).collect()
    sizes = Counter()
    for _, t, s in rows:
        sizes[s] += len(t.split())
    targets, taken = brute_targets(sizes), Counter()
    for row in found:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
        assert row.taken <= 3 * row.size and (row.size == 0 or row.taken % row.size == 0)
        taken[row.source] += row.taken
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.05)
    again = {r.doc_id: r.taken for r in source_mix.mix_sources(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.taken for r in found}
    words = source_mix.take_mix(docs).selectExpr("sum(size(split(trim(text), ' +')) * int(trim(text) != '')) AS n").first().n
    assert words == sum(taken.values())


def test_small_sources_of_uneven_texts_meet_their_targets(spark):
    r = random.Random(3)
    rows = [(i, "w " * int(r.lognormvariate(4, 1.5) + 1), f"s{i % 20:02}") for i in range(1000)]
    taken = {}
    for row in source_mix.mix_sources(documents(spark, rows)).collect():
        taken.setdefault(row.source, [row.target, 0])[1] += row.taken
    assert len(taken) == 20 and all(n == pytest.approx(target, rel=0.02) for target, n in taken.values())


def test_rounding_keeps_expectations():
    """Over many draws a document is taken as often as its fraction says."""
    import numpy as np

    sizes, parts = np.arange(50, 0, -1), np.tile([0.2, 0.5, 0.9], 17)[:50]
    total = sum(source_mix.settle(seed, sizes, sizes / 100, parts) for seed in range(4000)) / 4000
    assert np.abs(total - parts).max() < 0.04


def test_quotes_in_tags():
    """A quote opens a value only after '='; an apostrophe elsewhere doesn't swallow the article."""
    body = "".join(f"<p>Paragraph {i}, with commas, and enough words to count as text.</p>" for i in range(5))
    expected = [f"Paragraph {i}, with commas, and enough words to count as text." for i in range(5)]
    for opening in (
        "<article title='it's fine'>", "<article data-x=don't>", '<article title = "a > b">', "<article title='a > \"b'>", "<article it's>",
    ):
        page = f"<html><body>{opening}{body}</article></body></html>"
        assert html_text.main_text(page).split("\n") == expected, opening


def test_unclosed_quotes_take_linear_time():
    article = "<article>" + "<p>Some words, and some more words, in a paragraph.</p>" * 3 + "</article>"
    for piece in ('<a title="x>', "<a title='x> ", '<a ="', "<a ", "<a x=\"'", "<!-- x "):
        start = time.perf_counter()
        html_text.main_text(article + piece * (1_000_000 // len(piece)))
        assert time.perf_counter() - start < 20, piece


def test_verbatim_items_of_any_length(spark):
    """Items that stand word for word in a text are found whatever stands before and after them."""
    item = "How many moons does Jupiter have when Anna and Ben count only those over 3000 km wide at night there"
    words = item.split()
    items = [(n, " ".join(words[:n])) for n in range(3, len(words) + 1)]
    around = [("as it says here ", " and so on"), ("We ask. ", ". Next"), ("x, ", "\n"), ("", "")]
    texts = [(a + t + b, n) for n, t in items for a, b in around]
    texts += [(a + t.upper() + b, n) for n, t in items if n < 12 for a, b in around]
    clean = "many moons of other planets have been seen when people count them at night "
    docs = documents(spark, [(i, f"{clean}{t} {clean}", "s") for i, (t, _) in enumerate(texts)] + [(-1, clean * 3, "s")])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert {(i, n) for i, (_, n) in enumerate(texts)} <= found and all(doc_id >= 0 for doc_id, _ in found)


def test_names_that_begin_a_sentence_are_slots(spark):
    item = "Tom has 3 apples. Tom eats 1 of them. How many apples are left?"
    texts = {
        1: "Quiz: Ann has 8 apples. Ann eats 2 of them. How many apples are left? Six",
        2: "Quiz: Ann has 8 apples. Eve eats 2 of them. How many apples are left? Six",
        3: "and so " + item.lower(),
        4: "Ann has many apples, and nobody knows how many of them are left",
    }
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = decontaminate.contaminated(documents(spark, [(i, t, "s") for i, t in texts.items()]), benchmark).collect()
    assert {(r.doc_id, r.reworded) for r in rows} == {(1, True), (3, False)}


def test_long_items_in_other_case_are_found(spark):
    """Many short sentences, so that a lower-case copy shares no template window with the item."""
    item = "Rivers flow down. Lakes stay put. Clouds drift off. Winds blow hard. Stones lie still. Birds fly south."
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents(spark, [(1, "as we say, " + item.lower(), "s"), (2, "x " + item.upper()[:90], "s"), (3, item[:40], "s")])
    assert {r.doc_id for r in decontaminate.contaminated(docs, benchmark).collect()} == {1, 2}


def test_lists_of_names_and_numbers_are_no_leaks(spark):
    item = "Results: Anna Berta Carla Dora Emil Fritz Gustav Hans Ida Jonas 1 2 3 4 5 6 7 8 9 10"
    other = "Results: Kurt Lena Mona Nils Otto Paul Rosa Sven Tina Udo 11 12 13 14 15 16 17 18 19 20"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents(spark, [(1, f"see {item}.", "s"), (2, other, "s")])
    assert {r.doc_id for r in decontaminate.contaminated(docs, benchmark).collect()} == {1}
