"""Unusual texts: broken tags, repeated values, tables of numbers, texts with
very many findings.  All texts, pages and passwords here are made up."""

import random
import time

import pytest

from takedown.llm import decontaminate, html_text, lm_score, secret_scan

ARTICLE = "<p>The old mill by the river was sold again last spring, and its new owner has opened it to visitors.</p>" * 2
TEXT = "The old mill by the river was sold again last spring, and its new owner has opened it to visitors."


@pytest.mark.parametrize("page, text", [
    ("<article><p><a title='it's'>The dog's tail</a> is long.</p></article>", "The dog's tail is long."),
    ('<article><p class="a"">One line.</p></article>', "One line."),
    (f"<body><form action=/x><label>Search</label><input>{ARTICLE * 3}</form></body>", "\n".join([TEXT] * 6)),
    ("<form action=/x><p>Subscribe to our weekly letter.</p><label>Address</label></form>" + f"<article>{ARTICLE}</article>", f"{TEXT}\n{TEXT}"),
    (f'<div class="entry-content social-share-enabled">{ARTICLE}</div><div class="social share">Share</div>', f"{TEXT}\n{TEXT}"),
    (f"<article>{ARTICLE}</article><p>© 2024 The Mill Company</p>", f"{TEXT}\n{TEXT}"),
    (f"<article>{ARTICLE}</article><form class='newsletter'><p>{TEXT}</p></form>", f"{TEXT}\n{TEXT}"),
    ("<article><p>Copyright law protects the old mill.</p></article> <a href='x", "Copyright law protects the old mill."),
])
def test_page_texts_stay_whole(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("part", ["<a b=\"", "<a b='x ", "<a ", "<!-- <a \"", "<svg a='"])
def test_open_quotes_take_linear_time(part):
    begin = time.process_time()
    html_text.main_text("<p>x</p>" + part * 20_000)
    assert time.process_time() - begin < 2


def test_secrets_are_masked_where_they_stand(spark):
    model = secret_scan.train(secret_scan.example_findings(spark))
    texts = ['the address a1b2c3d4 stays; password = "a1b2c3" and a1b2c3 again', "same id, a1b2c3 is no secret here", None, ""]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (2, texts[2]), (3, texts[3])], "doc_id long, text string")
    found = secret_scan.find_secrets(docs, "doc_id", "text", model)
    assert [(r.id, r.at, r.value) for r in found.collect()] == [(1, texts[0].index('"a1b2c3"') + 1, "a1b2c3")]
    masked = sorted((r.doc_id, r.text) for r in secret_scan.mask(docs, "doc_id", "text", found).collect() if r.text)
    assert masked == sorted([(1, texts[0].replace('"a1b2c3"', '"[secret]"')), (1, texts[1])])


def test_places_of_many_candidates(spark):
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("abcdef0123456789", k=rng.choice([5, 20, 33]))) for _ in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    begin = time.time()
    found = secret_scan.candidates(docs, "doc_id", "text").select("n", "at", "value").collect()
    assert time.time() - begin < 30
    assert len(found) > 10_000 and [r.n for r in found] == list(range(len(found)))
    assert all(text.startswith(r.value, r.at) for r in found)


def test_number_tables_hold_no_items(spark):
    numbers = lambda seed, n: " ".join(str(random.Random(seed * 1000 + i).randint(1, 99)) for i in range(n))
    item = f"Add up these numbers from the old mill: {numbers(1, 28)}"
    docs = [(1, numbers(2, 60)), (2, f"Intro. {item} End."), (3, f"Add up these numbers from the old mill: {numbers(3, 28)}"), (4, numbers(4, 30_000))]
    items = spark.createDataFrame([(7, item), (8, numbers(5, 30))], "item_id long, text string")
    begin = time.time()
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items, "doc_id", "text", "item_id", "text").collect()
    assert sorted((r.id, r.item, r.changed) for r in found) == [(2, 7, False), (3, 7, True)]
    assert time.time() - begin < 60


def test_training_reads_texts_alike_at_every_size(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(lm_score, "fit_network", lambda *a, passes, **k: seen.append(passes) or a[4])
    for n in (3, 400):
        docs = spark.createDataFrame([(i, "the mill by the river " * (i % 7)) for i in range(n)], "doc_id long, text string")
        assert lm_score.score_documents(docs, "doc_id", "text", docs).count() == n
    assert seen == [1, 1]
