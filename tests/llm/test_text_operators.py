"""Text operators against plain versions, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskforge.llm import (
    bpe, decontamination, html_extraction, language_model, ngram_join, quality_rules, substring_dedup, toxicity, url_filter,
    warc_archive,
)
from riskforge.llm.queries import VOCABULARY, vocabulary
from riskforge.session import shared_dir
from tests.llm import brute_force

DOCS = "doc_id long, text string, n_words string, kept string"


def _texts() -> dict[int, str | None]:
    """Random words with copies, near copies, shared passages and odd rows."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["É", "é", "The", "the", "x,y"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, docs = text(45), {}
    for i in range(60):
        docs[i] = text(rng.randrange(1, 120))
    for i in range(60, 90):
        near = docs[i - 60].split()
        near[len(near) // 2] = "changed"
        docs[i] = " ".join(near)
    for i in range(90, 110):
        docs[i] = f"{text(rng.randrange(30))}\n{passage}\t{text(rng.randrange(30))}"
    for i, odd in enumerate([None, "", " \n\t ", "one", "ONE", "one two", "a b " * 300, "same line\nsame line\nother", docs[3], docs[3],
                             "\xa0\x85 \x1c", text(6000), "<|endoftext|> &amp; İΣ"]):
        docs[110 + i] = odd
    return docs


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as a table with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(d, t, "x", None) for d, t in texts.items()], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_groups(docs, texts, size, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs, size, percent).collect()}
    assert got == brute_force.similar(texts, size, percent)


def test_large_groups_are_multiplied_in_blocks(docs, texts, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ENTRIES", 100)
    monkeypatch.setattr(ngram_join, "BROADCAST_MEMBERS", 0)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs, 3, 90).collect()}
    assert got == brute_force.similar(texts, 3, 90)


def test_repeated_passages(docs, texts):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == brute_force.without_repeats(texts)


def test_benchmark_leaks(spark, docs, texts, monkeypatch):
    items = [(1, " ".join(texts[95].split()[-40:])), (2, texts[5]), (2, texts[5]), (3, None), (4, ""), (5, "One"), (6, "one two"), (7, texts[5])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = brute_force.leaks(texts, items)
    for limit in (1_000_000, 0):
        monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", limit)
        rows = decontamination.find_contamination(docs, benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in rows} == expected


def test_leaks_of_rows_that_share_an_id_or_have_none(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_COPIES", 2)
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(1, passage), (1, "clean"), (None, passage), (None, None), *[(None, "clean text")] * 5, (2, passage), (2, passage)]
    found = decontamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"),
                                               spark.createDataFrame([(7, passage)], "item_id long, text string")).collect()
    key = lambda r: (r[0] or 0, *r[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_hit) for r in found), key=key) == sorted(
        ((d, len((t or "").split()), 12 if t == passage else 0) for d, t in rows), key=key)


def test_text_statistics(docs, texts):
    rows = quality_rules.text_statistics(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        d: brute_force.statistics(t) for d, t in texts.items()}


def test_rules_are_learned_in_order_and_applied(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(("#" if i % 4 == 0 else "") + rng.choice("abcdefgh") * rng.randrange(2, 8) + str(rng.randrange(999))
                         for _ in range(40)), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(table, table.select("doc_id", "quality")))
    assert rules and rules[0][0].feature == "symbols_per_word"
    assert quality_rules.judge_quality(table, rules).where("kept <> (quality = 1)").count() == 0
    assert quality_rules.learn_rules(quality_rules.labelled_statistics(table, table.select("doc_id", "quality").limit(0))) == []


def test_tokens_equal_the_library(docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    for row in bpe.encode_and_decode(docs, vocabulary()).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é" + "x" * 200
    rows = [(1, "http://a/", long), (2, "http://b/\r\nx", long), (3, None, None), (4, "http://c/", ""), (5, "u", "short"), (6, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    index = warc_archive.write_archive(pages, f"{tmp_path}/bundles", f"{tmp_path}/index")
    got = {r.record_id: r for r in warc_archive.read_archive(index, f"{tmp_path}/bundles").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 1), **{i: ("response", None) for i in (3, 4, 5, 6)}}
    for page, _, html in rows:
        raw = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert warc_archive.read_record(index, f"{tmp_path}/bundles", page) == raw
    assert warc_archive.read_record(index, f"{tmp_path}/bundles", 99) is None


def test_archived_records_share_frames(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_archive, "FRAME_BYTES", 5_000)
    pages = spark.createDataFrame([(i, "http://a/", f"page {i}\r\n\r\n" + "é" * 20 * i) for i in range(100)], "page_id long, url string, html string")
    index = warc_archive.write_archive(pages.coalesce(1), f"{tmp_path}/bundles", f"{tmp_path}/index")
    assert 2 < index.select("frame").distinct().count() < 60
    assert warc_archive.read_archive(index, f"{tmp_path}/bundles").count() == 100
    for i in (0, 50, 99):
        assert warc_archive.read_record(index, f"{tmp_path}/bundles", i).decode() == f"page {i}\r\n\r\n" + "é" * 20 * i


def test_article_text_without_surroundings_and_host_template(spark):
    page = lambda i: (f"<html><head><title>t</title></head><body><nav>menu {i}</nav><div class='cookie-notice'>ok?</div><article><h1>Head {i}"
                      f"</h1><p>a&amp;b <b>c</b>d {i}<br>e{i}</p><p>Read more on this site</p><form>mail</form></article>"
                      f"<div id=comments>nice {i}</div><footer>f</footer>")
    rows = [(i, "http://host.example/x", page(i)) for i in range(20)]
    rows += [(50, "http://other.example/", page(50)), (51, None, None), (52, "x", ""), (53, "http://o/", "plain <i>te</i>xt"), (54, "http://o/", "<div>" * 3000 + "deep")]
    got = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[7] == "Head 7 a&b cd 7 e7"  # the sentence that all of the host's pages share is gone
    assert got[50] == "Head 50 a&b cd 50 e50 Read more on this site"
    assert [got[i] for i in (51, 52, 53, 54)] == ["", "", "plain text", "deep"]


def test_templates_of_small_hosts_and_of_layouts(spark):
    small = lambda i: f"<article><h1>Head {i}</h1><p>text {i}</p><p>Read more on this site</p></article>"
    news = lambda i: f"<article><section><h1>News {i}</h1><p>text {i}</p><p>All our news</p></section></article>"
    shop = lambda i: f"<article><div><p>Item {i}</p><p>price {i}</p><p>Free returns</p></div></article>"
    version = lambda i: f"<article><h1>One article</h1><p>first</p><p>second</p><p>edited {i}</p></article>"
    rows = [(i, "http://small.example/", small(i)) for i in (1, 2)] + [(3, "http://versions.example/", version(3)), (4, "http://versions.example/", version(4))]
    rows += [(100, "http://large.example/", "")] + [(i, "http://large.example/", (news if i % 2 else shop)(i)) for i in range(101, 131)]
    got = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in (1, 2)] == ["Head 1 text 1", "Head 2 text 2"]
    assert got[3] == "One article first second edited 3"  # two versions of an article are no template
    assert [got[i] for i in (100, 101, 102)] == ["", "News 101 text 101", "Item 102 price 102"]


def test_url_verdicts_and_aliases(spark):
    urls = {1: "http://A.com/x", 2: "https://www.example.com/en/1", 3: "http://m.example.com/en/", 4: "http://b.net/fr/?q", 5: "http://c.org/1",
            6: "http://d.org/2", 7: "http://e.org/3", 8: None, 9: "no scheme", 10: "http://com?x", 11: "http://notexample.com/en/"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    links = spark.createDataFrame([(urls[5], urls[4]), (urls[6], urls[5]), (urls[7], urls[4]), (urls[7] + "#top", "http://gone.org/")], "source string, target string")
    verdicts = lambda table: {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(pages, table).collect()}
    got = verdicts(links)
    assert got[1] == ("com/", "allow") and got[2] == ("www.example.com/en/", "allow") and got[3] == ("example.com/en/", "block")
    assert got[4] == ("net/fr/", "block") and got[11] == ("com/", "allow")
    assert {got[i] for i in (5, 6, 7)} == {(None, "block")}  # aliases of a blocked page
    assert {got[i] for i in (8, 9, 10)} == {(None, "allow")}
    assert {verdicts(links.union(spark.createDataFrame([(urls[6], urls[1])], links.schema)))[i][1] for i in (5, 6, 7)} == {"allow"}


def test_relative_link_targets_are_resolved(spark):
    refresh = lambda to: f"<meta http-equiv='refresh' content='0; url={to}'>"
    rows = [(1, "http://x.net/old", refresh("/es/new")), (2, "http://y.org/a", '<link rel="canonical" href="//z.net/fr/1">'),
            (3, "http://x.net/es", refresh("es/page.html")), (4, "http://x.net/a/b/c?q", refresh("../../es/./p?r#s")),
            (5, "http://x.net/b", refresh("/ok?next=http://x.net/es/new")), (6, "http://x.net/d", "<base href='/es/'>" + refresh("f")),
            (7, "http://x.net", refresh("es/g")), (8, "no host", refresh("/es/new")), (9, "http://x.net/h", refresh("https://q.net/es/")),
            (10, "http://x.net/i", refresh("mailto:a@x.net"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    links = url_filter.alias_links(pages)
    assert {r.source: r.target for r in links.collect()} == {
        "http://x.net/old": "http://x.net/es/new", "http://y.org/a": "http://z.net/fr/1", "http://x.net/es": "http://x.net/es/page.html",
        "http://x.net/a/b/c?q": "http://x.net/es/p?r#s", "http://x.net/b": "http://x.net/ok?next=http://x.net/es/new",
        "http://x.net/d": "http://x.net/es/f", "http://x.net": "http://x.net/es/g", "http://x.net/h": "https://q.net/es/"}
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(pages, links).collect()}
    assert {i for i, v in got.items() if v == "block"} == {1, 2, 3, 4, 6, 7, 9}


def test_toxicity_on_held_out_texts(spark):
    """Invented harmless words stand for insults."""
    rng = random.Random(2)
    text = lambda bad: " ".join([rng.choice(["lamp", "river", "stone", "cloud", "paper"]) for _ in range(30)] + ["grumblefoot", "mudnoodle"] * bad)
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id < 200").select("doc_id", "toxic"))
    scored = toxicity.score(table.where("doc_id >= 200"), model)
    assert scored.where("(toxicity >= 0.7) <> (toxic = 1)").count() == 0
    odd = toxicity.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert odd[0].toxicity == odd[1].toxicity < 0.7


def test_language_model_is_a_distribution_and_beats_word_counts(spark):
    """Texts of two invented languages, each with its own short words."""
    rng = random.Random(4)
    text = lambda short: " ".join(w for _ in range(40) for w in (rng.choice(short), f"{short[0]}word{int(rng.expovariate(0.1))}"))
    docs = spark.createDataFrame([(i, text(["the", "of"] if i % 2 else ["der", "zu"])) for i in range(300)], "doc_id long, text string")
    train, held = docs.where("doc_id % 5 <> 1"), docs.where("doc_id % 5 = 1")
    model, sizes = language_model.train(train)
    rows = {r.entry & (1 << 64) - 1: r for r in model.collect()}
    words = np.array([w for w, r in rows.items() if r["count"]], np.uint64)
    for before in words:
        host, pairs = rows[int(before)], language_model.pair_hashes(np.full(len(words), before), words)
        own = sum(rows[int(p)].own for p in pairs if int(p) in rows) / (language_model.STRENGTH + host["count"])
        total = own + host.parent * (sum(rows[int(w)].root for w in words) + sizes.unknown)
        assert total == pytest.approx(1, abs=1e-4)
    scored = language_model.score(held, model, sizes)
    mean, base = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert mean > base


def test_every_word_tells_which_word_follows(spark):
    """Made-up texts in which each of twelve long words has one successor; the other order says the same words."""
    ring = [f"longword{i}" for i in range(12)]
    texts = [" ".join(ring[(start + step * i) % 12] for i in range(36)) for step in (1, -1) for start in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r for r in language_model.score(docs, *language_model.train(docs.where("doc_id < 12"))).collect()}
    for i in range(12):
        assert scores[i].base_score == pytest.approx(scores[i + 12].base_score)
        assert scores[i].score > scores[i + 12].score + 30


def test_language_scores_do_not_depend_on_partitions(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(f"w{int(rng.expovariate(0.05))}" for _ in range(200))) for i in range(200)], "doc_id long, text string")
    one, five = [{r.doc_id: r.score for r in language_model.score(d, *language_model.train(d)).collect()} for d in (docs.coalesce(1), docs.repartition(5))]
    assert one == pytest.approx(five, rel=1e-9)


def test_language_model_leaves_little_on_disk(spark):
    """Of the sampled tables only the last remain, and no shuffle file outlives the query that wrote it."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in str(files.getAllFiles().mkString("\n")).split("\n") if "/shuffle_" in f}
    docs = spark.createDataFrame([(i, f"w{i % 7} w{i % 3} w{i % 2} w{i % 7} w{i % 3}") for i in range(40)], "doc_id long, text string")
    tables, before = Path(shared_dir(spark).removeprefix("file:"), "tables", "language"), shuffled()
    earlier = set(tables.glob("*"))
    assert language_model.score(docs, *language_model.train(docs)).count() == 40
    sampled = [p for new in set(tables.glob("*")) - earlier for p in new.glob("*/*") if p.is_dir()]
    assert sorted(p.parent.name for p in sampled) == ["pairs", "words"]
    # The count above is a query of the test's own and may leave one shuffle; files go in the background.
    left = lambda: {re.search(r"shuffle_(\d+)", f)[1] for f in shuffled() - before}
    until = time.monotonic() + 20
    while len(left()) > 1 and time.monotonic() < until:
        time.sleep(0.2)
    assert len(left()) <= 1


def test_base_score_equals_a_plain_computation(spark):
    texts = {1: "The cat the", 2: None, 3: "a cat", 4: "unknown the"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    tokens = {d: [*(t or "").lower().split(), "END"] for d, t in texts.items()}
    counts = Counter(w for d in (1, 2, 3) for w in tokens[d])
    total, distinct = sum(counts.values()), len(counts)
    for r in language_model.score(docs, *language_model.train(docs.where("doc_id < 4"))).collect():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(w in counts for w in tokens[r.doc_id]))
        assert r.base_score == pytest.approx(base)


def test_binomial_draws():
    words = np.arange(200_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for n, p in [(1, 0.3), (12, 0.9), (400, 0.01), (5000, 0.4), (3, 1.0), (3, 0.0)]:
        got = language_model._binomial(np.full(len(words), n), np.full(len(words), p), words, 3)
        assert got.min() >= 0 and got.max() <= n
        assert got.mean() == pytest.approx(n * p, abs=5 * (n * p * (1 - p) / len(words)) ** 0.5 + 1e-12)
        assert got.var() == pytest.approx(n * p * (1 - p), rel=0.03, abs=1e-12)


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert ngram_join.similar_groups(empty).count() == 0
    assert substring_dedup.remove_repeats(empty).count() == 0
    assert decontamination.find_contamination(empty, items).count() == 0
    assert bpe.encode_and_decode(empty, vocabulary()).count() == 0
    assert toxicity.score(empty, toxicity.train(empty, labels)).count() == 0
    assert quality_rules.judge_quality(empty, quality_rules.learn_rules(quality_rules.labelled_statistics(empty, labels))).count() == 0
    assert html_extraction.extract_text(pages).count() == 0
    assert url_filter.filter_urls(pages, url_filter.alias_links(pages)).count() == 0
    model, sizes = language_model.train(empty)
    assert language_model.score(empty, model, sizes).count() == 0
