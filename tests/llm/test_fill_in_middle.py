"""Fill-in-middle examples against a direct evaluation on strings.  All texts
are made up for the test."""

import hashlib
import re

import pytest

from takedown.llm import fill_in_middle

TEXTS = [None, "", "one line", "a\nb\nc", "a\nb\n", "\n\n\n", "has <S> inside\nplain", "é\n😀 two\nthree\n" * 40, "x" * 200_000 + "\n" + "y", "<P", "<\nP>\n<"]


def direct(doc_id, text, rate=100):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate", [100, 40])
def test_examples_equal_a_direct_evaluation(spark, rate):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS * 4)] + [(3, TEXTS[3], "repeated"), (None, "no\nid\n", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")  # the column form is replaced
    made = fill_in_middle.restore(fill_in_middle.make_examples(docs, "doc_id", "text", rate=rate))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text, _ in rows:
        n, form, before, inside, output = direct(doc_id, text, rate)
        want.append((doc_id, text, n, form, before, inside, output, sha(output), text or "", sha(text or "")))
    columns = ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256", "restored", "restored_sha256"]
    assert sorted(map(tuple, made.select(columns).collect()), key=repr) == sorted(want, key=repr)
    assert {form for _, _, _, form, *_ in want} == {"plain", "psm", "spm"}


def test_empty_table_and_other_sentinels(spark):
    docs = spark.createDataFrame([(1, "a<|f|>\nb"), (2, "a\nb<P>\n")], "doc_id long, text string")
    marks = ("<|pre|>", "<|mid|>", "<|suf|>")
    made = fill_in_middle.restore(fill_in_middle.make_examples(docs, "doc_id", "text", sentinels=marks), sentinels=marks)
    assert all(r.restored == r.text and r.form != "plain" for r in made.collect())
    assert fill_in_middle.restore(fill_in_middle.make_examples(docs.limit(0), "doc_id", "text")).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle.make_examples(docs, "doc_id", "text", sentinels=("||", "<M>", "<S>"))
