"""Corpus operators against brute force on small tables made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskroll.llm import exact_dedup, language_id, main_text, near_duplicates, source_mixing, top_k, toxicity

SCHEMA = "doc_id long, text string, source string, keep_id string"


def test_exact_dedup_keeps_the_longest_and_remembers(spark, scratch):
    rows = [(4, "a b"), (2, "ab"), (3, "a  b"), (7, None), (6, ""), (9, "c"), (9, "c"), (None, "ab")]
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in rows], SCHEMA)
    index = exact_dedup.DigestIndex(spark, f"{scratch}/index", buckets=4)
    found = exact_dedup.deduplicate(docs, index).collect()
    assert len(found) == len(rows)
    assert sorted(r["keep_id"] for r in found if r["kept"]) == [3, 6, 9]
    assert {r["doc_id"]: r["group_size"] for r in found}[2] == 4
    assert exact_dedup.kept_documents(docs, exact_dedup.deduplicate(docs, index)).count() == 3
    later = exact_dedup.deduplicate(spark.createDataFrame([(1, "a   b", None, None), (8, "new", None, None)], SCHEMA), index)
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in later.collect()} == {(1, 3, False), (8, 8, True)}
    assert exact_dedup.deduplicate(docs.limit(0), index).count() == 0


def test_mix_meets_its_limits_and_loses_nothing(spark):
    rows = [(i, "word " * (1 + i % 5), "big" if i % 10 else "rare", None) for i in range(2000)] + [(5000, "x", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = source_mixing.plan_mix(docs, max_repeats=3.0)
    repeats = {r["source"]: r["repeats"] for r in plan.collect()}
    assert repeats["big"] == pytest.approx(1) and repeats[None] == pytest.approx(3, abs=1e-3)
    readings = source_mixing.mix(docs, plan)
    assert readings.select("row.doc_id").distinct().count() == len(rows)
    words = readings.groupBy("row.source").agg(F.sum(source_mixing.word_count(F.col("row.text"))).alias("n"), F.first("weight").alias("w"))
    total = sum(r["n"] for r in words.collect())
    for row in words.where("source IS NOT NULL").collect():
        assert row["n"] / total == pytest.approx(row["w"], abs=0.01)
    shares = spark.createDataFrame([(0.9,), (0.1,)], "share double")
    a = source_mixing.find_exponent(shares, target_entropy=0.8)
    w = np.array([0.9**a, 0.1**a])
    w /= w.sum()
    assert -(w * np.log2(w)).sum() == pytest.approx(0.8, abs=1e-6)
    assert source_mixing.mix(docs.limit(0), source_mixing.plan_mix(docs.limit(0))).count() == 0


def brute_force_components(rows):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [(rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i])) for i in range(len(rows))]


def test_near_duplicates_equal_brute_force(spark):
    choose = random.Random(2)
    rows = [(0, None), (1, ""), (2, "A b"), (3, "a  B"), (4, "a b c d e"), (5, "a b c d e f")]
    for size in (8, 9, 10, 12, 20, 60, 150, 700):
        for _ in range(4):
            base = [f"w{choose.randrange(10**6)}" for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, 3):
                text = list(base)
                for _ in range(edits * max(1, size // 60)):
                    text[choose.randrange(len(text))] = f"x{choose.randrange(10**6)}"
                rows.append((len(rows), " ".join(text[: len(text) - choose.randrange(3)])))
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)
    found = sorted(tuple(r) for r in near_duplicates.near_duplicates(docs).collect())
    assert found == brute_force_components(rows)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "PIVOTS_PER_ROOT", 1)
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 150)
    draw = np.random.default_rng(1)
    rows = [(i, (draw.normal(size=6) * (i % 7)).round(1).tolist()) for i in range(600)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, []), rows[7]]
    vectors = top_k.to_integers(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = {}
    for row in top_k.top_k(vectors, F.col("vec_id") % 9 == 0, k=4).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    whole = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 256)
    for query in range(0, 600, 9):
        scores = whole @ whole[query]
        best = [int(i) for i in np.lexsort((np.arange(600), -scores)) if i != query][:4]
        assert found[query] == [(i, int(scores[i])) for i in best]
    assert top_k.top_k(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_language_is_learned_and_odd_texts_are_rejected(spark):
    words = {"aa": "the and with from this that", "bb": "der und mit von diese dass"}
    choose = random.Random(3)
    rows = [(i, " ".join(choose.choices(words[lang].split(), k=40)), lang) for i in range(60) for lang in words]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", None)], "doc_id long, text string, language string")
    learned = language_id.learn_dictionaries(docs.withColumnRenamed("language", "lang"))
    found = language_id.identify(docs.withColumnRenamed("language", "lang"), learned).collect()
    assert all(r["language"]["lang"] == r["lang"] for r in found if r["doc_id"] < 900)
    assert {r["language"]["lang"] for r in found if r["doc_id"] >= 900} == {"und"}
    assert language_id.identify(docs, {}).where("language.rejected").count() == docs.count()


def test_toxicity_finds_marked_texts(spark):
    choose = random.Random(5)
    calm = "river stone cloud table paper window garden light".split()
    rows = [(i, " ".join(choose.choices(calm, k=20)) + (" badword" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(found[i]["predicted"] == int(i % 4 == 0) for i in range(200, 400))
    assert found[1000]["score"] == found[1001]["score"] < 0.5 and found[200]["evidence"]
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("score > 0").count() == 0


@pytest.mark.parametrize("tenths", [3, 6, 9])
def test_toxicity_works_at_any_toxic_share(spark, tenths):
    # Texts and the marking word are made up for the test; the word also stands in a few clean texts.
    choose = random.Random(6)
    calm = "river stone cloud table paper window garden light".split()
    toxic = [int(i % 10 < tenths) for i in range(1000)]
    rows = [(i, " ".join(choose.choices(calm, k=20)) + (" badword" if y or i % 100 == 99 else "")) for i, y in enumerate(toxic)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic[i]) for i in range(700)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(found[i] == toxic[i] for i in range(700, 1000) if i % 100 != 99)


@pytest.mark.parametrize(("calm", "join", "marker", "forms"), [
    ("河石云桌纸窗园光山水", "", "恶毒", ["恶毒", "「恶毒」", "恶毒。"]),
    ("river stone cloud table paper", " ", "bad", ["bad", "(bad)", "“Bad”,", "bad!"]),
    ("river stone cloud table paper", " ", "badword", ["badword", '"badwords"', "«badword»", "x/badword"]),
    ("river stone cloud table paper", " ", "b***", ["b***", "b***,", "B***ing"]),
])
def test_toxicity_reads_whole_texts(spark, calm, join, marker, forms):
    # Texts and marking words are made up for the test; held-out texts hold other forms of the word than the examples.
    choose = random.Random(7)
    calm = calm.split() if join else list(calm)

    def text(word):
        words = choose.choices(calm, k=30)
        return join.join([*words[:15], *([word] if word else []), *words[15:]])

    rows = [(i, text(marker if i % 4 == 0 else "")) for i in range(200)]
    rows += [(1000 + i, text(form)) for i, form in enumerate(forms)] + [(2000 + i, text("")) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(found[i] == int(i < 2000) for i in found if i >= 1000)


def test_nearest_examples_equal_a_full_comparison():
    draw = np.random.default_rng(3)
    rows = []
    for i in range(400):
        terms = np.sort(draw.choice(40, draw.integers(1, 6), replace=False)).tolist()
        rows.append({"doc_id": i, "terms": terms, "counts": draw.integers(1, 4, len(terms)).tolist(), "toxic": int(i % 3 == 0)})
    votes = toxicity.build_index(rows, draw.uniform(1, 5, 40))
    dense = np.zeros((len(votes.ids), 40))
    for term, (example, value) in enumerate(votes.postings):
        dense[example, term] = value
    assert votes.examples.sum() == 400 and votes.toxic.sum() == sum(row["toxic"] for row in rows)
    for row in rows[:50]:
        terms = np.array(row["terms"])
        weights = votes.weigh(terms, np.array(row["counts"]))
        cosines = (dense[:, terms] @ weights).round(9)
        found, near = votes.nearest(terms, weights)
        ordered = np.sort(np.repeat(cosines, votes.examples.astype(int)))[::-1]
        least = max(ordered[toxicity.NEIGHBOURS - 1], 1e-9)
        assert sorted(found) == np.flatnonzero(cosines >= least).tolist()
        assert near == pytest.approx(np.sort(cosines[cosines >= least])[::-1])


def test_toxicity_does_not_depend_on_ids(spark):
    """Other ids and another order of equal examples, of which some are toxic, change no score."""
    choose = random.Random(4)
    texts = [f"plain words here {'badword' if i % 3 == 0 else 'calm'} {'worseword' if i % 15 == 0 else ''}" for i in range(300)]
    labels = [int(i % 3 == 0 and choose.random() < 0.6) for i in range(300)]
    scores = []
    for seed in (1, 2):
        ids = random.Random(seed).sample(range(10**6), 300)
        docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").repartition(3)
        labelled = spark.createDataFrame([(ids[i], labels[i]) for i in range(200)], "doc_id long, toxic int")
        found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labelled).collect()}
        scores.append([found[i] for i in ids])
    assert scores[0] == scores[1] and len(set(scores[0])) > 1


def test_language_margin_is_one_rule_for_all_lengths(spark):
    """A tie rejects a text only where a byte more or less would not matter."""
    same = {"aa": b"some words in a language", "bb": b"some words in a language"}
    rng = random.Random(1)
    long = " ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(600))
    docs = spark.createDataFrame([(1, "Some words."), (2, long), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.language for r in language_id.identify(docs, same).collect()}
    assert not found[1].rejected and found[2].rejected and found[3].rejected and found[1].lang == "aa"
    assert language_id.identify(docs.limit(0), same).count() == 0


#: A page with every kind of boilerplate, made up for the test.
PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1><a href="/">Home</a></header>
<div class="cookie-notice"><p>We use cookies to make this site better for everyone who reads it.</p></div>
<main><h2>Storm &amp; rain</h2><p>A storm hit<br>the   coast on Monday, said the office.<p>Rain.</p>
<div class="share">Share this on social media</div></main>
<section id="comments"><article class="comment"><p>What a great article, thank you for writing it!</p></article></section>
<form><label>Mail</label></form><script>var x = "<p>no</p>";</script><footer>All rights reserved</footer></body></html>"""


def test_main_text_is_the_article_alone(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "<a><b")], "page_id long, url string, html string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.extract_main_text(pages).collect()}
    text = "Storm & rain\nA storm hit the coast on Monday, said the office.\nRain."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize("wrapped", [
    '<div class="content has-sidebar"><article>{}</article></div>',
    '<div id="page" class="site comments-open"><article>{}</article></div>',
    '<div class="right-sidebar"><main>{}</main></div>',
    '<article class="post category-social tag-search">{}</article>',
    '<div class="layout page-with-sidebar"><div class="post">{}</div><div class="sidebar"><p>Read our other stories too.</p></div></div>',
])
def test_names_of_other_parts_do_not_hide_an_article(wrapped):
    # Pages made up for the test.
    prose = "The storm reached the coast on Monday and went on to the hills. " * 8
    inner = f'<header class="entry-header"><h1 id="search-goes-on">Search goes on</h1></header><p>{prose}</p>'
    page = ('<body><header class="site-header"><p>Our site</p></header>' + wrapped.format(inner)
            + '<div class="comment-list"><article><p>What a great story, thank you!</p></article></div>'
            + '<div class="footer-content"><p>All rights reserved by us.</p></div></body>')
    assert main_text.main_text(page) == f"Search goes on\n{prose.strip()}"


@pytest.mark.parametrize("around", [
    '<section class="commentaires"><p>Quel bel article, merci beaucoup !</p></section><article>{}</article>',
    '<article>{}<div class="publicite">Achetez maintenant nos belles chaussures pas cher du tout.</div></article>',
    '<div class="x7"><p>Come to our shop, which is open every day.</p></div><main>{}</main>',
    '<article>{}<article class="x8"><p>What a great story, thank you for writing it!</p></article></article>',
    '<div class="x9"><div>{}</div></div><div class="x7">Come to our shop, which is open every day.</div>',
])
def test_place_on_the_page_tells_articles_from_the_rest(around):
    # Pages made up for the test; most names say nothing.
    prose = "The storm reached the coast on Monday and went on to the hills. " * 12
    assert main_text.main_text(f"<body>{around.format(f'<p>{prose}</p><p>{prose}</p>')}</body>") == f"{prose.strip()}\n{prose.strip()}"


def test_text_in_several_parts_stays_whole():
    # Made up for the test: sections of one story, short and long, without any telling tag.
    parts = ["The storm reached the coast on Monday and went on to the hills. " * n for n in (9, 1, 5, 2)]
    page = "<body>" + "".join(f"<div><p>{part}</p></div>" for part in parts) + "</body>"
    assert main_text.main_text(page) == "\n".join(part.strip() for part in parts)


def test_neighbours_correct_a_doubtful_block():
    # Made up for the test: two words alone look like a menu entry, between paragraphs they belong to the text.
    prose = "The storm reached the coast on Monday and went on to the hills."
    assert main_text.main_text("<div><div>All gone.</div></div>") == ""
    assert main_text.main_text(f"<div><p>{prose}</p><div>All gone.</div><p>{prose}</p></div>") == f"{prose}\nAll gone.\n{prose}"


def test_very_long_and_deep_pages():
    # Made up for the test: 20,000 blocks, and 20,000 elements that are never closed.
    line = "<{0}>The storm reached the coast on day {1}.</{0}>"
    flat = main_text.main_text("".join(line.format("p", i) for i in range(20_000)))
    assert flat.count("\n") == 19_999
    assert main_text.main_text("".join(f"<article><p>The storm reached the coast on day {i}." for i in range(20_000))) != ""


def test_cut_is_the_cheapest_labelling():
    draw = random.Random(8)
    for _ in range(60):
        n = draw.randint(1, 7)
        scores = [draw.uniform(-2, 2) for _ in range(n)]
        edges = [(draw.randrange(n), draw.randrange(n), draw.random()) for _ in range(n)]
        edges = [e for e in edges if e[0] != e[1]]

        def cost(labels, scores=scores, edges=edges):
            against = sum(abs(s) for s, x in zip(scores, labels, strict=True) if (s > 0) != bool(x))
            return against + sum(w for a, b, w in edges if labels[a] != labels[b])

        best = min(cost([k >> i & 1 for i in range(n)]) for k in range(2**n))
        assert cost(main_text.label_by_cut(scores, edges)) == pytest.approx(best)
