"""The jobs and pipeline stages over small stored tables with odd rows.

All texts, pages, keys and benchmark items here are made up for the tests.
"""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from takedown.llm import jobs

WORDS = {
    "en": "the house by river was sold to a friend of old teacher and then painted in green while many people watched it from their garden".split(),
    "de": "das haus am fluss wurde an einen freund des alten lehrers verkauft und dann grün gestrichen während viele leute aus dem garten zusahen".split(),
}
ITEM = "Yesterday morning Sam bought 12 apples and 7 pears, then Sam gave 7 kg to the old school nearby."
KEY = hashlib.sha1(b"made up").hexdigest()
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, lang, n=60):
    return " ".join(rng.choice(WORDS[lang], n))


@pytest.fixture(scope="module")
def documents():
    """Row 200 repeats row 0, and row 201 adds a word to a long text; then come
    an item, a key, a row without letters, and a null and an empty text."""
    rng = np.random.default_rng(9)
    texts = [(sentence(rng, lang), lang) for _ in range(100) for lang in WORDS]
    texts += [texts[0], (sentence(rng, "en", 3000), "en"), (sentence(rng, "en") + " " + ITEM, "en"), (f'{sentence(rng, "en")} token = "{KEY}"', None)]
    texts += [("12 + 3 = 15", "en"), (None, "en"), ("", None)]
    return [(i, text, lang, "site", len(text or "")) for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    save("documents", documents, DOCUMENTS)
    save("benchmark", [(1, ITEM), (2, None), (3, "")], "item_id long, text string")
    save("pages", [(4, "http://a.test", "<p>ä</p>"), (2, None, "<p>ä</p>"), (3, "u", None), (9, "u", "")], "page_id long, url string, html string")
    return folder


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_languages_of_held_out_documents(spark, tables, documents):
    found = {r.doc_id: r for r in jobs.document_languages(spark, tables).collect()}
    assert len(found) == len(documents)
    for doc_id, text, lang, *_ in documents:
        assert found[doc_id].held_out == (fold(doc_id, 5) == 0)
        assert 0 <= found[doc_id].score <= 1
        assert found[doc_id].lang_pred == ((lang or "en") if any(c.isalpha() for c in text or "") else "und")


def test_fingerprints_equal_a_direct_evaluation(spark, tables, documents):
    found = {r.doc_id: r for r in jobs.near_duplicate_documents(spark, tables).collect()}
    assert len(found) == len(documents)
    for doc_id, text, *_ in documents:
        words = (text or "").lower().split()  # the texts hold no other capitals or spaces
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[doc_id].fingerprint == f"{bits:016x}"
    assert found[200].component_id == 0


def test_archive_records_of_pages(spark, tables):
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    found = {tuple(r) for r in jobs.web_archive_records(spark, tables).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()}
    assert found == {(2, 9, digest("<p>ä</p>"), "response", None), (4, 9, digest("<p>ä</p>"), "revisit", 2),
                     (3, 0, digest(""), "response", None), (9, 0, digest(""), "revisit", 3)}


def test_scores_hold_out_a_seventh(spark, tables, documents):
    found = {r.doc_id: r for r in jobs.document_scores(spark, tables).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: fold(i, 7) == 2 for i, *_ in documents}
    assert {r.train_tokens for r in found.values()} == {sum(len((t or "").split()) + 1 for i, t, *_ in documents if fold(i, 7) != 2)}


def test_stages_keep_mask_and_drop_what_they_should(spark, tables, documents):
    columns = [part.split()[0] for part in DOCUMENTS.split(", ")]
    stages = dict(corpus_pipeline.STAGES)
    run = lambda name, rows: stages[name](spark, spark.createDataFrame(rows, DOCUMENTS), tables)
    ids = lambda df: sorted(r.doc_id for r in df.collect())
    everything = [i for i, *_ in documents]

    spoken = run("languages", documents)
    assert spoken.columns == columns and ids(spoken) == everything[:204]
    single = run("near duplicates", documents + documents[5:8])
    groups = {r.component_id for r in jobs.near_duplicate_documents(spark, tables).collect()}
    assert single.columns == columns and ids(single) == sorted(groups) and 200 not in groups
    clean = run("benchmark", documents)
    assert clean.columns == columns and ids(clean) == [i for i in everything if i != 202]
    masked = run("secrets", documents)
    want = {d[0]: (d[1], d[4]) for d in documents}
    hidden = want[203][0].replace(KEY, "[secret]")
    want[203] = (hidden, len(hidden))
    got = {r.doc_id: (r.text, r.n_chars) for r in masked.collect()}
    assert masked.columns == columns
    assert {i: t for i, (t, _) in got.items()} == {i: t for i, (t, _) in want.items()} and got[203] == want[203]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, tables, name):
    if name == "tokens" and not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    assert dict(corpus_pipeline.STAGES)[name](spark, spark.createDataFrame([], DOCUMENTS), tables).count() == 0
