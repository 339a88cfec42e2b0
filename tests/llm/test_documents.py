"""Quality, duplicates, fingerprints, surrogates, shards, scores and page text on made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations
from random import Random
from time import process_time
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from fleetflow.llm import fingerprints, likelihood, near_duplicates, quality
from fleetflow.llm.likelihood import score_documents
from fleetflow.llm.main_text import extract_main_text, main_text
from fleetflow.llm.sharding import assign_shards, lookup_table
from fleetflow.llm.surrogates import replace_personal_data
from fleetflow.llm.words import words_of
from tests.llm.rows import WORDS, by_id, documents, odd_texts, prose


def test_quality_measures_equal_brute_force_and_junk_is_rejected(spark):
    junk = [re.sub(r"(\w) ", r"\1$$$ ", prose(i, 90)) for i in range(50, 60)]
    texts = odd_texts() + junk + [prose(i, 90) for i in range(60, 70)]
    first = len(odd_texts())
    labels = spark.createDataFrame([(first + i, int(i >= 10)) for i in range(20) if i % 5], "doc_id long, quality int")
    found = by_id(quality.rate_documents(documents(spark, texts), labels))
    for number, text in enumerate(texts):
        words = WORDS.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        row = found[number]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert not any(found[first + i].kept for i in range(10)) and all(found[first + i].kept for i in range(10, 20))


def test_every_labelled_text_counts(spark):
    texts = [f"w{i} x{i % 977} {'#' * (i % 5)}" for i in range(20_500)]
    labels = spark.range(len(texts)).selectExpr("id AS doc_id", "int(id % 3 > 0) AS quality")
    buckets, text = quality.ngram_buckets(words_of(texts))
    weights = quality.ratio_weights(*(np.bincount(b, minlength=quality.BUCKETS) for b in (buckets, buckets[text % 3 > 0])))
    scores = np.bincount(text, weights[buckets]) / np.bincount(text)
    found = by_id(quality.rate_documents(documents(spark, texts), labels))
    assert np.allclose([found[i].score for i in range(len(texts))], scores)


def test_threshold_has_the_fewest_texts_on_the_wrong_side(spark):
    rated = [((i * 37 % 101) // 3 / 7, int(i * 37 % 101 + i % 40 > 60)) for i in range(400)]
    good, bad = ([s for s, q in rated if q == k] for k in (1, 0))
    cuts = sorted({s for s, _ in rated})
    wrong = lambda cut: round(sum(s < cut for s in good) / len(good) + sum(s >= cut for s in bad) / len(bad), 9)
    best = min(range(len(cuts)), key=lambda i: wrong(cuts[i]))
    frame = lambda rows: spark.createDataFrame(rows, "score double, quality int").repartition(5)
    assert quality.best_threshold(frame(rated)) == (cuts[best - 1] + cuts[best]) / 2
    assert quality.best_threshold(frame([(1.0, 1), (2.0, 1)])) == -np.inf


def test_components_equal_all_pairs(spark):
    base = [prose(i, 60).split(" ") for i in range(4)]
    texts = odd_texts() + [" ".join(w if (k * j + i) % 29 else "changed" for j, w in enumerate(words)) for i, words in enumerate(base) for k in range(12)]
    sets = []
    for text in texts:
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    parent = list(range(len(texts)))
    root = lambda i: i if parent[i] == i else root(parent[i])
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            low, high = sorted((root(i), root(j)))
            parent[high] = low
    found = by_id(near_duplicates.group_near_duplicates(documents(spark, texts), shingle_words=4))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(s), root(i), root(i) == i) for i, s in enumerate(sets)}


def test_texts_with_a_quarter_added_are_all_linked(spark):
    longer = [prose(i, 203).split() for i in range(300)]  # 200 shingles, 160 of them in the shorter text
    texts = [" ".join(words[:n]) for words in longer for n in (163, 203)]
    found = by_id(near_duplicates.group_near_duplicates(documents(spark, texts), shingle_words=4))
    assert [found[i].component_id for i in range(len(texts))] == [i - i % 2 for i in range(len(texts))]


def test_large_groups_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    rows = spark.createDataFrame([(1, i, [*range(i, i + 20)]) for i in range(15)], "group int, id int, hashes array<long>")
    edges = near_duplicates.link_groups(rows, 90).collect()  # only neighbours overlap by 90 %
    reached = {0}
    for _ in range(15):
        reached |= {x for e in edges if reached & set(e) for x in e}
    assert reached == set(range(15)) and near_duplicates.link_groups(rows, 95).count() == 0


def test_fingerprints_follow_order_and_edits(spark):
    texts = odd_texts()
    found = by_id(fingerprints.compare_edited(documents(spark)))
    for number, text in enumerate(texts):
        text, after = text or "", texts[number - 1] or ""
        assert found[number].n_chars == len(text)
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        digest = spark.range(1).select(F.sha2(F.lit(edited).cast("binary"), 256)).first()[0]
        assert found[number].edited_sha256 == digest
    assert found[2].fingerprint == found[4].fingerprint and found[6].fingerprint == "" and found[6].near_edited == 1
    words = prose(9, 200).split(" ")
    swapped = " ".join(words[100:] + words[:100])
    a, b, c = [r[0] for r in spark.createDataFrame([(" ".join(words),), (swapped,), (" ".join(sorted(words)),)], "t string").select(fingerprints.order_minhash(F.col("t"))).collect()]
    alike = lambda x, y: sum(p == q for p, q in zip(x, y)) / len(x)
    assert 1 > alike(a, b) > alike(a, c)  # the same words, ever less in order


def test_surrogates_are_distinct_consistent_and_in_format(spark):
    # Made-up people, numbers and secrets.
    texts = ["Mrs. Anna Berg and Mrs. Berg, anna.berg@Mail.example.com", "ANNA.BERG@mail.example.com or +1 (084) 555-3661", "084-555-3661, 4111 1111 1111 1111",
             'token = "f231efbfd1fdb295f161be24c505140eae764acc" at 10.20.30.40', "Released 2024-01-02 as v1.2.3 with 123456 changes", None, ""]
    found = by_id(replace_personal_data(documents(spark, texts), "key"))
    assert [found[i].n_replaced for i in range(7)] == [3, 2, 2, 2, 0, 0, 0]
    assert [found[i].text for i in (4, 5, 6)] == texts[4:]
    title, given, surname = re.match(r"(Mrs\.) (\w+a) (\w+) and Mrs\. \3,", found[0].text).groups()
    assert (given, surname) != ("Anna", "Berg")
    assert found[0].text.split()[-1].lower() == found[1].text.split()[0].lower()
    phone = re.search(r"\+1 \((\d{3})\) (\d{3})-(\d{4})$", found[1].text).groups()
    assert found[2].text.startswith("-".join(phone)) and phone != ("084", "555", "3661")
    assert re.fullmatch(r'token = "[0-9a-f]{40}" at (\d+\.){3}\d+', found[3].text)
    many = documents(spark, [f"10.0.{i // 250}.{i % 250 + 1}" for i in range(600)])
    assert replace_personal_data(many, "key").select("text").distinct().count() == 600


def test_surnames_agree_and_crowded_kinds_end(spark):
    # Made-up names and addresses: short surnames collide often, and all addresses of one vowel each exist.
    names = [f"{a}{b}" for a in "BDFGK" for b in "aeiouäöüyé"]
    texts = [f"Mr. Karl {n} met Mr. {n} and Mrs. Anna {n}." for n in names]
    mails = [f"{a}@{b}.co" for a in "aeiou" for b in "aeiou"]
    found = by_id(replace_personal_data(documents(spark, texts + mails), "key"))
    surnames = []
    for i in range(len(texts)):
        (_, one), (_, alone), (_, other) = re.findall(r"(Mr\.|Mrs\.)(?: \w+)?? (\w+)(?=[ .](?:met|and|$)|\.$)", found[i].text)
        assert one == alone == other and one not in names
        surnames.append(one)
    new = [found[len(texts) + i].text for i in range(len(mails))]
    assert len(set(surnames)) == len(names) and len(set(new)) == len(mails) and set(new).isdisjoint(mails)
    assert all(re.fullmatch(r"[a-z]+@[a-z]\.co", mail) for mail in new)


def test_shards_take_equal_shares_and_few_rows_move(spark):
    names = [f"s{i}" for i in range(10)]
    table, less = lookup_table(names, 1009), lookup_table(names[:-1], 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    assert sum(a != b for a, b in zip(table, less)) < 300
    rows = assign_shards(documents(spark).withColumn("shard", F.lit(0)), names, ["text"]).collect()
    assert len(rows) == len(odd_texts()) and {r.shard for r in rows} <= set(names)
    assert len({r.shard for r in rows if r.doc_id in (2, 4)}) == 1


def test_scores_learn_from_the_corpus(spark):
    # Each of these texts keeps to one of two made-up languages of twenty words.
    speak = lambda i: " ".join(f"{'ab'[i % 2]}{Random(i * 1000 + j).choice('bcdfghklmnprstvwxzjq')}o" for j in range(150))
    texts = odd_texts() + [speak(i) for i in range(150)]
    found = by_id(score_documents(documents(spark, texts), frequent_words=50))
    tokens = [[*WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    held = [crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for words, out in zip(tokens, held) if not out for w in words)
    total = counts.total()
    for i, words in enumerate(tokens):
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[i], len(words), sum(w in counts for w in words), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), abs_tol=1e-6)
    unseen = [found[i] for i in range(16, len(texts)) if held[i]]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) * 0.95


def test_every_document_shapes_the_model(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "TOKENS_A_MODEL", 10_000, raising=False)
    texts = [prose(i, 8) for i in range(3000)]
    ids = spark.range(3000).orderBy(F.pmod(F.xxhash64("id"), F.lit(1 << 30)).desc())
    last = next(r.id for r in ids.collect() if not likelihood.is_held_out(r.id))
    score = lambda: {r.doc_id: r.score for r in score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    before = score()
    texts[last] = " ".join(reversed(texts[last].split()))  # the counts of words stay
    after = score()
    assert any(before[i] != after[i] for i in before if i != last)


def test_frequent_words_are_found_without_a_search(monkeypatch):
    keys = np.unique(np.random.default_rng(3).integers(-(1 << 62), 1 << 62, 150_000))
    known = {key: i % 50 + 1 for i, key in enumerate(keys[::2].tolist())}
    vocabulary = likelihood.Vocabulary(keys[::2], np.array(list(known.values())), np.full(64, 1e6), np.full(64, 1e4))
    search, searched = np.searchsorted, []
    monkeypatch.setattr(np, "searchsorted", lambda among, these: searched.append(len(these)) or search(among, these))
    assert vocabulary.look_up(keys)[1].tolist() == [known.get(key, 0) for key in keys.tolist()]
    assert 0 < sum(searched) < len(keys) / 10


PAGE = """<html><head><title>No</title><script>var t="</p>";</script></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies, sorry.</div><div id=content><h1>Fish &amp; chips</h1><p>First, a para<b>graph</b>
of   some length, with commas.<p>Second <a href=x>link</a>.<br>More<ul><li>one<li>two</ul><div class="ad">Buy this, now, cheap</div></div>
<section class="comments"><p>I, a reader, think so, and so, and so.</p></section><aside>Side</aside><form>Mail <input></form><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_out_what_surrounds_it(spark):
    want = "Fish & chips First, a paragraph of some length, with commas. Second link. More one two"
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old"), (3, "", "old"), (4, "plain words", "old"), (5, "<p>cut <b", "old")], "page_id int, html string, text string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found == {1: want, 2: "", 3: "", 4: "plain words", 5: "cut <b"}
    assert main_text("<div>" * 3000 + "deep") == "deep"


def test_short_sections_stay_beside_a_long_one():
    line = "A sentence, of a made-up article " * 9
    long, short = [f"<section>{f'<p>{line}</p>' * n}</section>" for n in (20, 2)]
    page = f"<article><h1>Title</h1>{long}<h2>Next</h2>{short}<ul><li>item</ul><blockquote>said</blockquote></article><div><p>Else</p></div>"
    text = main_text(f"<body>{page}</body>")
    assert text == " ".join(["Title", *[line.strip()] * 20, "Next", *[line.strip()] * 2, "item", "said"])


def test_a_wrapper_named_after_its_side_column_keeps_its_text():
    text = "<p>Some text, long enough to read.</p>"
    for name in ("content has-sidebar", "site no-sidebar", "post has-comments", "page-with-sidebar"):
        assert main_text(f'<div class="{name}">{text}<div class="left-sidebar">Side</div></div>') == "Some text, long enough to read."
    assert main_text('<p>Some <span class="ad">Buy</span> text</p>') == "Some text"
    for tag in ("article", "main"):
        page = f'<div class="content-sidebar"><{tag}>{text}<div class="comments"><article class="comment">I think so</article></div></{tag}></div>'
        assert main_text(page) == "Some text, long enough to read."


def test_wrappers_keep_the_article():
    text, search = "Some text, long enough to read.", '<form><input> Search <button>Go</button></form>'
    for inside in (f"<article><p>{text}</p></article>", f"<main><p>{text}</p></main>", f"<div><p>{text}</p></div>"):
        assert main_text(f'<body><form id="aspnetForm">{inside}</form></body>') == text
        assert main_text(f"<body>{search}{inside}</body>") == text
    for name in ("post category-advertising", "entry tag-social-science", "page search-engine-history", "menu-open"):
        assert main_text(f'<body class="x"><div class="{name}"><p>{text}</p></div></body>') == text, name
    for name in ("content sidebar", "post-comments", "nav menu-open", "entry-footer"):
        assert main_text(f'<body><div><p>{text}</p></div><div class="{name}"><p>Aside, one, two.</p></div></body>') == text, name


def test_all_parts_of_an_unmarked_article_are_kept():
    long, short = "<p>Word after word, and more.</p>" * 40, "<h2>End</h2><section><p>Short.</p></section><ul><li>one</li><li>two</li></ul>"
    menu = '<div><a href="/">Home</a> <a href="/b">Blog</a></div>'
    wanted = " ".join(["Title", *["Word after word, and more."] * 40, "End Short. one two"])
    assert main_text(f"<body>{menu}<div><h1>Title</h1><section>{long}</section>{short}</div></body>") == wanted
    assert main_text(f"<body>{menu}<h1>Title</h1><div><section>{long}</section></div>{short}</body>") == wanted


def test_time_follows_length_on_broken_pages():
    for piece in ("<a", "<div>", "<b>", "<a href=", "</p>", "<p><b>", "<li><i>"):
        started = process_time()
        main_text(piece * 20_000)
        assert process_time() - started < 5, piece


def test_self_closed_drawings_hide_no_text():
    assert main_text('<p>one <svg class="i"/> two</p><p>three</p>') == "one two three"
    assert main_text('<p>one <math alt="a > b" /> two <svg><path d="M0"/>no</svg> three</p>') == "one two three"


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (quality.rate_documents(none, labels), near_duplicates.group_near_duplicates(none), fingerprints.compare_edited(none),
                   replace_personal_data(none, "key"), score_documents(none), assign_shards(none, ["a"], ["doc_id"])):
        assert result.count() == 0


def test_null_and_repeated_ids(spark):
    same = prose(5, 60)
    rows = spark.createDataFrame([(None, same), (None, prose(6, 60)), (1, same), (1, same), (2, same)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int")
    groups = near_duplicates.group_near_duplicates(rows).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in groups) == [(0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    for result in (quality.rate_documents(rows, labels), fingerprints.compare_edited(rows), replace_personal_data(rows, "key"), score_documents(rows)):
        assert result.count() == 5
